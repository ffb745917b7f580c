"""Reading warehouse tables and landed feeds; writing CSV exports and tables."""
