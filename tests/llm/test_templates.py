from aerostat.llm.templates import contaminated
from tests.llm.texts import prose, table, with_odd_rows

QUESTION = "A baker sells 12 loaves every morning and Anna buys 3 of them for her shop . How many loaves does the baker have left when Anna goes home ?"


def test_finds_copies_and_questions_with_other_values(spark):
    changed = QUESTION.replace("12", "40").replace("3", "7").replace("Anna", "Boris")
    mixed_up = QUESTION.replace("12", "3").replace("Anna", "Boris", 1)
    texts = [prose(1, 50) + " " + QUESTION + " " + prose(2, 50), prose(3, 80), "So : " + changed, prose(4, 20), mixed_up]
    items = spark.createDataFrame([(7, QUESTION), (8, QUESTION), (9, None), (10, ""), (None, "some text")], "item_id long, text string")
    out = {r.doc_id: r for r in contaminated(with_odd_rows(spark, table(spark, texts)), items).collect()}
    assert {0, 2} <= set(out) and not {1, 3, 900, 901, 902} & set(out)
    assert out[0].item_id == 7 and out[0].exact and not out[2].exact and out[2].agreement == 1


def test_several_versions_of_a_question_in_one_document(spark):
    versions = [QUESTION] + [QUESTION.replace("12", str(40 + k)).replace("3", str(60 + k)).replace("Anna", name) for k, name in enumerate(["Boris", "Carla", "Dario"])]
    longer = [v.replace("for her shop", "for her small new shop") for v in versions]
    texts = [" ".join(versions[:2]), prose(1, 40) + " . " + f" . {prose(2, 30)} . ".join(versions[1:]), " ".join(longer[1:])]
    items = spark.createDataFrame([(7, QUESTION)], "item_id long, text string")
    out = {r.doc_id: r for r in contaminated(table(spark, texts), items).collect()}
    assert set(out) == {0, 1, 2}
    assert out[0].exact and out[0].coverage == 1 and not out[1].exact and not out[2].exact


def test_short_questions_are_found_word_for_word_only(spark):
    texts = ["We asked who wrote Macbeth and when.", "Quiz : Who wrote Hamlet ? Shakespeare", "who wrote Harry Potter", "who wrote Harry Lime", "5 and 6"]
    items = spark.createDataFrame([(1, "Who wrote Hamlet?"), (2, "Who wrote Harry Potter?"), (3, "5 + 6"), (4, "Who Met The Man With The Golden Gun In Rome")], "item_id long, text string")
    texts.append("Once asked : who met the man with the golden gun in Rome ?")
    assert {(r.doc_id, r.item_id) for r in contaminated(table(spark, texts), items).collect()} == {(1, 1), (2, 2), (5, 4)}


def test_empty_tables(spark):
    docs, items = table(spark, [QUESTION]), spark.createDataFrame([(1, QUESTION)], "item_id long, text string")
    assert contaminated(docs.limit(0), items).count() == 0
    assert contaminated(docs, items.limit(0)).count() == 0
