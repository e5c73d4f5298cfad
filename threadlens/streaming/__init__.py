"""Streaming jobs over an append-only Parquet table.

Each job needs its own ``out_dir`` for its checkpoint and output tables. When restarted with the
same directory, it resumes from the checkpoint without losing or duplicating rows. No job uses a
watermark, because late rows must not be dropped. By default a job processes all available files
and then returns its table; use ``Pace`` to change this.
"""

from threadlens.streaming.runner import Pace

__all__ = ["Pace"]
