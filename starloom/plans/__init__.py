"""DataFrame plans that define the warehouse tables: raw to silver, and silver to the star schema."""
