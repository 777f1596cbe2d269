"""Jobs that update stored results incrementally, one batch at a time.

Each batch is a single commit to a ``Store``, so loads are atomic and idempotent.
"""
