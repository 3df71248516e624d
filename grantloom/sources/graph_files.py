"""Bulk-import graph files: seven tab-separated datasets with role-bearing
headers (``id:ID``, ``:LABEL``, ``:START_ID``, ``:END_ID``, ``:TYPE``).

Each dataset is written as a folder of gzip parts with a header, values that
contain tabs, quotes or line breaks quoted (quotes doubled), no trimming.
Writing replaces the whole folder, so parts of an earlier or failed run are
never merged into a new one.

The graph loader keeps the first row of an id.  A table that is sorted when it is
written keeps its order through the part names, and readers can ask for each row's
``position``, which sorts as the rows do.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from grantloom.sources.tsv import read_tsv_gz, write_tsv_gz

NODE_DATASETS = ("bio_entity_nodes", "research_project_nodes", "patent_nodes",
                 "clinical_trial_nodes", "publication_nodes")
EDGE_DATASETS = ("project_entity_edges", "patent_trial_publink_project_edges")
DATASETS = NODE_DATASETS + EDGE_DATASETS

# Column renames between DataFrames and file headers.
TO_FILE = {"id": "id:ID", "label": ":LABEL", "src": ":START_ID", "dst": ":END_ID", "type": ":TYPE"}
FROM_FILE = {v: k for k, v in TO_FILE.items()}

# Declared file schemas, so an empty dataset still has its header and a
# reader binds columns by name with fixed types.
FILE_COLUMNS = {
    "research_project_nodes": ["id", "label", "activity", "administering_ic", "application_type", "title",
                               "fiscal_year", "project_start", "project_end", "budget_start", "budget_end",
                               "total_cost", "org_name", "org_state", "core_project_num"],
    "bio_entity_nodes": ["id", "label", "name"],
    "patent_nodes": ["id", "label", "name"],
    "clinical_trial_nodes": ["id", "label", "study"],
    "publication_nodes": ["id", "label"],
    "project_entity_edges": ["src", "dst", "type"],
    "patent_trial_publink_project_edges": ["src", "dst", "type"],
}


def _schema(name: str) -> str:
    types = {"fiscal_year": "int", "total_cost": "bigint"}
    return ", ".join(f"`{TO_FILE.get(c, c)}` {types.get(c, 'string')}" for c in FILE_COLUMNS[name])


def write_graph_files(tables: dict[str, DataFrame], out_dir: str) -> dict[str, str]:
    """Write the seven datasets under ``out_dir``; returns their paths."""
    paths = {}
    for name in DATASETS:
        df = tables[name].select([tables[name][c].alias(TO_FILE.get(c, c)) for c in FILE_COLUMNS[name]])
        paths[name] = f"{out_dir.rstrip('/')}/{name}"
        write_tsv_gz(df, paths[name])
    return paths


def read_graph_files(spark: SparkSession, in_dir: str, positions: bool = False) -> dict[str, DataFrame]:
    """Read the seven datasets back, with their plain column names and, if wanted, ``position``."""
    # A zipped part is read by one task from start to end, so numbers grow within it.
    place = F.concat(F.element_at(F.split(F.input_file_name(), "/"), -1),
                     F.lpad(F.monotonically_increasing_id().cast("string"), 20, "0")).alias("position")
    out = {}
    for name in DATASETS:
        df = read_tsv_gz(spark, f"{in_dir.rstrip('/')}/{name}", _schema(name))
        out[name] = df.select([df[f"`{c}`"].alias(FROM_FILE.get(c, c)) for c in df.columns] + ([place] if positions else []))
    return out
