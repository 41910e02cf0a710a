"""Movie data mart: builds report views from raw title catalog dumps and regional cinema files."""
