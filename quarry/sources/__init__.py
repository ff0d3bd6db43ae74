"""Table and file readers, writers and the shared work folder."""
from quarry.sources.tables import read_table
from quarry.sources.workspace import fresh_dir, materialize, remove_own_dir, work_root

__all__ = [
    "fresh_dir",
    "materialize",
    "read_table",
    "remove_own_dir",
    "work_root",
]
