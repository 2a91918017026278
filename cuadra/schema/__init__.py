"""Table definitions: typed columns, named constraints and identity columns."""
