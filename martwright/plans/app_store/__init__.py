"""App store jobs: load seven related files as tables, bulk update them and migrate to documents."""
