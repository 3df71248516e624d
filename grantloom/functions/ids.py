"""Graph identifiers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Node identifier prefixes, by node kind.
NODE_PREFIXES = {
    "project": "nihreporter.project:",
    "publication": "pubmed:",
    "patent": "google.patent:US",
    "trial": "clinicaltrials:",
}

# Node labels, by node kind.
NODE_LABELS = {
    "project": "ResearchProject",
    "publication": "Publication",
    "patent": "Patent",
    "trial": "ClinicalTrial",
    "entity": "BioEntity",
}

# Edge types, by target node kind.
EDGE_TYPES = {
    "patent": "has_patent",
    "trial": "has_clinical_trial",
    "publication": "has_publication",
    "entity": "has_grounded_term",
}


def node_id(kind: str, col: Column | str) -> Column:
    """Prefix the key with the node kind's prefix; a NULL key gives NULL."""
    c = F.col(col) if isinstance(col, str) else col
    return F.concat(F.lit(NODE_PREFIXES[kind]), c.cast("string"))


def term_curie(db: Column | str, ident: Column | str) -> Column:
    """Raw CURIE: lower-cased source, a colon, the identifier as written."""
    d = F.col(db) if isinstance(db, str) else db
    i = F.col(ident) if isinstance(ident, str) else ident
    return F.concat(F.lower(d), F.lit(":"), i)
