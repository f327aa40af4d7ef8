"""Command-line interface for running jobs and plans, manually or from a scheduler."""
