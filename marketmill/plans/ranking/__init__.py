"""Multi-factor stock rankings and downstream analyses."""
