"""Where jobs keep their work."""

from __future__ import annotations

import os

from ledgerline.session import work_dir


def test_work_folders_share_one_parent(spark):
    folders = {work_dir(spark, "x") for _ in range(500)}
    assert len(folders) == 500 and len({os.path.dirname(f) for f in folders}) == 1
