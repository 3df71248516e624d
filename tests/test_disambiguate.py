import re

from pyspark.sql import Row

from grantloom.operators.disambiguate import context_words, disambiguate_mentions


def test_context_picks_the_entity_its_words_point_to(spark):
    # Made-up abstracts: 'cold' is ambiguous between a disease and a
    # temperature; 'rhinovirus' and 'freezer' are unambiguous synonyms
    # whose contexts teach the model which words go with which entity.
    virus = "patients with {} showed nasal congestion sneezing and fever symptoms"
    lab = "samples kept in the {} at minus eighty degrees celsius storage"
    rows = []
    for i in range(6):
        rows.append(Row(application_id=i, abstract_text=virus.format("rhinovirus"), line_no=i))
        rows.append(Row(application_id=100 + i, abstract_text=lab.format("freezer"), line_no=100 + i))
    rows.append(Row(application_id=500, abstract_text=virus.format("cold"), line_no=500))
    rows.append(Row(application_id=501, abstract_text=lab.format("cold"), line_no=501))
    abstracts = spark.createDataFrame(rows, "application_id long, abstract_text string, line_no long")
    vocab = spark.createDataFrame(
        [("rhinovirus", "DOID", "DOID:10", "common cold", 0.9), ("cold", "DOID", "DOID:10", "common cold", 0.7),
         ("cold", "MESH", "D003080", "Cold Temperature", 0.8), ("freezer", "MESH", "D003080", "Cold", 0.9)],
        "norm_text string, db string, id string, entry_name string, score double")
    stops = spark.createDataFrame([("the",), ("and",), ("with",), ("in",), ("at",)], "word string")
    chosen = {r.application_id: (r.db, r.id) for r in disambiguate_mentions(abstracts, vocab, stops).collect()}
    assert chosen == {500: ("DOID", "DOID:10"), 501: ("MESH", "D003080")}


def test_context_is_cut_off_at_the_ends_of_the_text(spark):
    tokens = [f"w{i}" for i in range(12)]
    texts = spark.createDataFrame([(1, 1, ", ".join(tokens))], "application_id long, line_no long, text string")
    spans = [(0, 1), (1, 2), (5, 3), (10, 2), (0, 12)]
    mentions = spark.createDataFrame([(1, 1, *span) for span in spans],
                                     "application_id long, line_no long, token_start int, token_count int")
    found = sorted((r.token_start, r.word) for r in context_words(mentions, texts, 4).collect())
    assert found == sorted((start, word) for start, n in spans for word in tokens[max(start - 4, 0):start] + tokens[start + n:start + n + 4])


def test_texts_are_annotated_before_the_result_reads_them_once(spark, tmp_path):
    # Made-up abstracts.
    rows = [(1, "the cold virus spreads", 1), (2, "the cold store freezes", 2), (3, "a rhinovirus spreads", 3)]
    spark.createDataFrame(rows, "application_id long, abstract_text string, line_no long").write.parquet(f"{tmp_path}/abstracts")
    vocab = spark.createDataFrame(
        [("rhinovirus", "DOID", "10", "Cold", 0.9), ("cold", "DOID", "10", "Cold", 0.7), ("cold", "MESH", "3", "Cold", 0.8)],
        "norm_text string, db string, id string, entry_name string, score double")
    chosen = disambiguate_mentions(spark.read.parquet(f"{tmp_path}/abstracts"), vocab)
    # With one profile no word tells entities apart, so the vocabulary's score decides.
    assert {(r.application_id, r.id) for r in chosen.collect()} == {(1, "3"), (2, "3")}
    plan = chosen._jdf.queryExecution().optimizedPlan().toString()
    assert len(re.findall(r"Relation \[[^]]*abstract_text", plan)) == 1
