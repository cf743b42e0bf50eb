"""DataFrame operators that the reports compose."""
