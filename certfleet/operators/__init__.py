"""DataFrame operators and the persisted tables that some of them maintain."""
