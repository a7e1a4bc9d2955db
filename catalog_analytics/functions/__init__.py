"""Column expression builders. Every function returns a ``Column`` and runs
inside whole-stage code generation; none of them calls Python per row."""
