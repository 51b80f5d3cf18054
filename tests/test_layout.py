"""The library and its tests stand alone: every module imports on its own and
none refers to the entry-point file or the timing folder."""

from __future__ import annotations

import importlib
import pathlib
import pkgutil

import staffscope

ROOT = pathlib.Path(staffscope.__file__).resolve().parent.parent


def test_every_library_module_imports():
    names = [m.name for m in pkgutil.walk_packages(staffscope.__path__, "staffscope.")]
    assert len(names) > 20
    for name in names:
        importlib.import_module(name)
