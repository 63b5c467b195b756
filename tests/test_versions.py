"""Numbered records: whole versions only, no lost updates, and the way back."""

from __future__ import annotations

import pytest
from py4j.protocol import Py4JJavaError

from loanrisk.versions import Versions


def test_versions_follow_one_another(spark, tmp_path):
    versions = Versions(spark, f"{tmp_path}/new")
    assert versions.current() == (0, {})
    assert versions.publish({"table": "é"}, after=0) == 1
    assert versions.publish({"table": "b"}, after=1) == 2
    with pytest.raises(Py4JJavaError):
        versions.publish({"table": "late"}, after=1)
    assert Versions(spark, f"{tmp_path}/new").current() == (2, {"table": "b"})
    assert versions.numbers() == [1, 2] and versions.read(1) == {"table": "é"}
