"""Ingest from a landing folder of made-up delivered files, traps included."""

import zipfile

import pytest

from grantloom.plans.ingest import EmptyExport
from grantloom.plans.graph import DuplicateApplicationIds
from grantloom.plans.landed import build_landed_graph, landed_graph, stage_landing_folder
from grantloom.sources.snapshot_csv import UnbalancedQuotes, read_snapshot_csv


def _zip(path, text, second=True):
    with zipfile.ZipFile(path, "w") as zf:
        zf.writestr("first.csv", text.encode("latin-1"))
        if second:
            zf.writestr("second.csv", b"APPLICATION_ID\n-1\n")


@pytest.fixture
def landing(tmp_path):
    d = tmp_path / "landing"
    (d / "old").mkdir(parents=True)
    # All values below are made up for the test.
    _zip(d / "RePORTER_PRJ_C_FY2020.zip",
         'APPLICATION_ID,PROJECT_TITLE,CORE_PROJECT_NUM,FY,ORG_NAME,TOTAL_COST\n'
         '1,"Caf\xe9 study",R01A,2020,"Org ""One""",12.0\n'
         '2,"Two\nlines",R01A,2020,Org Two,\n'
         '3,too,many,fields,here,x,y\n'
         '4,N/A,R01B,2020\n')
    _zip(d / "RePORTER_PRJ_C_FY2021.zip",
         'FY,EXTRA,APPLICATION_ID,CORE_PROJECT_NUM,PROJECT_TITLE\n2021,zzz,5,R01B,Five\n')
    _zip(d / "RePORTER_PRJABS_C_FY2020.zip", 'APPLICATION_ID,ABSTRACT_TEXT\n1,"ring ring ring"\n')
    _zip(d / "RePORTER_PUBLINK_C_2020.zip", 'PMID,PROJECT_NUMBER\n11,R01A\n12,R01B\n')
    (d / "Patents_9.csv").write_text("PATENT_ID,PATENT_TITLE,PROJECT_ID,ORG_NAME\n9,Old,R01A,X\n")
    (d / "Patents_10.csv").write_text('PATENT_ID,PATENT_TITLE,PROJECT_ID,ORG_NAME\n1,"A\r\nB",R01A,X\n2,C,R01B,Y\n')
    (d / "ClinicalStudies_5.csv").write_text(
        "ClinicalTrials.gov ID,Study,Core Project Number,Study Status\nNCT1,S,R01B,Active\n")
    (d / "RePORTER_PRJ_C_FY2020.zip.bak").write_bytes(b"junk")
    (d / "notes.txt").write_text("notes")
    (d / ".hidden").write_text("x")
    return str(d)


def test_stage_landing_folder(spark, landing, tmp_path):
    staged = stage_landing_folder(spark, landing, str(tmp_path / "staged"))
    projects = {r.application_id: r for r in staged["projects"].collect()}
    assert sorted(projects) == [1, 2, 4, 5]
    assert projects[1].project_title == "Caf\xe9 study" and projects[1].org_name == 'Org "One"'
    assert projects[1].total_cost == 12
    assert projects[2].project_title == "Two\nlines" and projects[2].total_cost is None
    assert projects[4].project_title is None and projects[4].org_name is None  # null token, short line
    assert projects[5].fy == 2021 and projects[5].core_project_num == "R01B" and projects[5].org_name is None
    assert [r.n_skipped for r in staged["skipped_lines"].collect()] == [1]
    patents = {r.patent_id: r.patent_title for r in staged["patents"].collect()}
    assert patents == {"1": "A\r\nB", "2": "C"}
    assert staged["trials"].collect()[0].trial_id == "NCT1"
    assert sorted(r.pmid for r in staged["publinks"].collect()) == [11, 12]


def test_missing_kind_is_named(spark, landing, tmp_path):
    import os
    os.remove(f"{landing}/ClinicalStudies_5.csv")
    with pytest.raises(EmptyExport, match="trials"):
        stage_landing_folder(spark, landing, str(tmp_path / "staged"))


@pytest.fixture
def reference_tables(spark):
    return (spark.createDataFrame([("ring", "MESH", "D001", "Ring", 0.9)],
                                  "norm_text string, db string, id string, entry_name string, score double"),
            spark.createDataFrame([("the",)], "word string"),
            spark.createDataFrame([("mesh", "mesh", None)], "alias string, prefix string, embedded_prefix string"))


def test_landed_graph_is_replaced_in_one_step(spark, landing, reference_tables, tmp_path):
    out = str(tmp_path / "graph")
    with pytest.raises(FileNotFoundError):
        landed_graph(spark, out)
    run = build_landed_graph(spark, landing, *reference_tables, out)
    edges = sorted(map(tuple, landed_graph(spark, out).edges.distinct().collect()))
    project = "nihreporter.project:"
    # Application 4 has no title, so it is no node.
    assert edges == [(f"{project}1", "google.patent:US1", "has_patent"), (f"{project}1", "mesh:D001", "has_grounded_term"),
                     (f"{project}1", "pubmed:11", "has_publication"), (f"{project}2", "google.patent:US1", "has_patent"),
                     (f"{project}2", "pubmed:11", "has_publication"), (f"{project}5", "clinicaltrials:NCT1", "has_clinical_trial"),
                     (f"{project}5", "google.patent:US2", "has_patent"), (f"{project}5", "pubmed:12", "has_publication")]
    assert spark.read.parquet(f"{run}/staged/skipped_lines").collect()[0].n_skipped == 1
    assert spark.read.parquet(f"{run}/graph/edges").where("not kept").count() == 3
    assert build_landed_graph(spark, landing, *reference_tables, out) != run
    assert sorted(map(tuple, landed_graph(spark, out).edges.distinct().collect())) == edges

    # Made-up delivery that repeats an application: the run fails and the graph stays.
    _zip(f"{landing}/RePORTER_PRJ_C_FY2022.zip", "APPLICATION_ID,PROJECT_TITLE\n5,Five again\n")
    with pytest.raises(DuplicateApplicationIds, match="5 "):
        build_landed_graph(spark, landing, *reference_tables, out)
    assert sorted(map(tuple, landed_graph(spark, out).edges.distinct().collect())) == edges


def test_quote_left_open_in_the_last_column_fails_the_read(spark, tmp_path):
    path = tmp_path / "Patents_1.csv"
    path.write_text('PATENT_ID,ORG_NAME\n1,"open\n2,b\n3,c\n')
    with pytest.raises(UnbalancedQuotes, match="Patents_1"):
        read_snapshot_csv(spark, str(path), "PATENT_ID string, ORG_NAME string")
    path.write_text('PATENT_ID,ORG_NAME\n1,"a ""quoted""\nname"\n2,b\n')
    rows = read_snapshot_csv(spark, str(path), "PATENT_ID string, ORG_NAME string").collect()
    assert [(r.PATENT_ID, r.ORG_NAME) for r in rows] == [("1", 'a "quoted"\nname'), ("2", "b")]
