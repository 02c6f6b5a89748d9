"""Load plans that translate mapping rules into an import's insert, update and child table steps."""
