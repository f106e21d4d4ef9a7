"""Intermediate tables: where they are written and when they go."""

import os
from types import SimpleNamespace

import pytest

from gambit.functions.materialize import cut_scope, materialize
from gambit.session import shared_dir


def folder_of(table):
    return os.path.dirname(table.inputFiles()[0].removeprefix("file://"))


def session(master, **settings):
    """Stands for a session, since a running one can't change this setting."""
    return SimpleNamespace(conf=SimpleNamespace(get=settings.get), sparkContext=SimpleNamespace(master=master))


def test_only_a_local_session_may_do_without_a_shared_folder(spark):
    assert folder_of(materialize(spark.range(3))).startswith(shared_dir(spark))
    assert shared_dir(session("yarn", **{"spark.checkpoint.dir": "hdfs:///shared/"})) == "hdfs:///shared"
    assert os.path.isdir(shared_dir(session("local[2]"))) and shared_dir(session("local[2]")) == shared_dir(session("local[4]"))
    with pytest.raises(RuntimeError):
        shared_dir(session("yarn"))


def test_a_scope_removes_only_its_own_tables(spark):
    kept = materialize(spark.range(3))
    with cut_scope():
        gone = folder_of(materialize(spark.range(3)))
        assert os.path.isdir(gone)
    assert not os.path.exists(gone) and kept.count() == 3
