"""Named entry points. Each takes a SparkSession and a data directory, and returns its result.

Plans that write output accept `out_dir`. If it is omitted, they write to a new directory in shared
scratch space and leave the input data unchanged. Time-dependent plans accept `now`, so that runs
are reproducible.
"""

from datetime import datetime, timezone

# Snapshot timestamp of the sample warehouse. Scheduled runs pass their own `now`.
SNAPSHOT_TIME = datetime(2025, 7, 1, tzinfo=timezone.utc)

# The sample warehouse's largest tenant, the default wherever a single tenant is needed.
SAMPLE_TENANT = "kelvundo"
