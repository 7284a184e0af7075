"""Fault injection helpers for tests."""

from chartmill.sources.lake import Lake


class CrashDuringSwap(Lake):
    """Simulate a killed job by exiting without cleanup after moving the published output aside."""

    def _switch(self, output_dir, staging_dir, backup_dir):
        self.files.move(output_dir, backup_dir)
        self.files.remove_if_own = lambda path: False
        raise SystemExit
