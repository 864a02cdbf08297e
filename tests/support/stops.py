"""Failure injection: crash a job after it writes data but before it records the commit."""

from contextlib import contextmanager
from unittest.mock import patch

import pytest

from quaybook.sinks import filesystem, tables


@contextmanager
def stop_at_marker(path_part: str, module=tables, after: bool = False):
    """Inject and expect a failure when the job writes a marker whose path contains ``path_part``.

    The failure is raised just before the marker is written, or just after if ``after`` is set.
    """

    def failing_put_marker(spark, path):
        if after or path_part not in path:
            filesystem.put_marker(spark, path)
        if path_part in path:
            raise RuntimeError("stopped by the test")

    with patch.object(module, "put_marker", failing_put_marker):
        with pytest.raises(Exception, match="stopped by the test"):
            yield
