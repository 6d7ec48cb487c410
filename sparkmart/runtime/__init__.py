"""Runtime support for jobs: session setup, shared scratch space and concurrent actions."""
