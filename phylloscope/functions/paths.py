"""Path pieces: base name, suffix and stem, for POSIX-style paths."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def base_name(path: Column) -> Column:
    """Text after the last '/' (the whole path when it has none)."""
    return F.substring_index(path, "/", -1)


def suffix(name: Column) -> Column:
    """Text from the name's last '.' to its end; empty when that '.' is the first character.

    So '.jpg' has no suffix and '.x.jpg' has '.jpg'.  Case is kept.
    """
    return F.regexp_extract(name, r"(?s)^.+(\.[^.]*)$", 1)


def stem(name: Column) -> Column:
    """The name without its suffix."""
    return name.substr(F.lit(1), F.length(name) - F.length(suffix(name)))


def direct_child_name(path: Column, directory: Column) -> Column:
    """The entry name when ``path`` is ``directory + '/' + name`` with no further '/', else NULL."""
    prefix = F.concat(directory, F.lit("/"))
    rest = path.substr(F.length(prefix) + 1, F.length(path))
    direct = F.startswith(path, prefix) & ~F.contains(rest, F.lit("/"))
    return F.when(direct, rest)
