"""Storage for warehouse tables, logs and intermediate results."""
