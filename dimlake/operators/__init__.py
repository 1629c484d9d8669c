"""Generic ``DataFrame -> DataFrame`` operators, table-agnostic and parameterized by column role."""
