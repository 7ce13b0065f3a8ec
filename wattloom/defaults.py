"""Default values for job parameters."""

from datetime import datetime

# Jobs never read the system clock, so every run is reproducible. Scheduled runs pass their own ``as_of``.
AS_OF = datetime(2021, 11, 20, 10, 0)

# Time zone for local days, report bounds and wall-clock revision times.
LOCAL_ZONE = "Europe/Copenhagen"

# Large enough to keep a big cluster busy, but small enough that a failed batch is cheap to retry.
FILES_PER_BATCH = 1000
BYTES_PER_BATCH = 64 << 30

# Number of files a stored period may have beyond what its rows need before a merge into it also triggers compaction.
SPARE_FILES = 64
