"""DataFrame operators: daily model, scoring, forecasting, reporting and line hygiene."""
