"""List type definitions and the query plans that rank their titles."""
