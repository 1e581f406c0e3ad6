"""Batch jobs: table rebuilds, partial refreshes, migrations, merges and replays."""
