"""Generic distributed operators, independent of the file and disk domain model."""
