"""Library tests. They run concurrently, so numpy is limited to a single thread."""

import os

os.environ.setdefault("OMP_NUM_THREADS", "1")
