"""Benchmark items that stand in a document more than once, or in another form."""

from emberline.llm.decontaminate import find_benchmark_items

# Invented exam questions.
TRAIN = "A train leaves Rome with 40 wagons and carries 12 kg of mail for Anna while Anna reads"
BOXES = " ".join(f"Then the box number {n} holds {n + 20} red balls and weighs {n + 50} pounds." for n in range(1, 6))


def found(spark, item, *texts):
    items = spark.createDataFrame([(1, item)], "item_id long, text string")
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    return {r.doc_id: r.reworded for r in find_benchmark_items(docs, items).collect()}


def test_an_item_is_found_beside_versions_of_it(spark):
    versions = [TRAIN.replace("40", a).replace("12", b).replace("Anna", c) for a, b, c in (("55", "9", "Olga"), ("70", "31", "Vera"))]
    assert found(spark, TRAIN, ". ".join([TRAIN, *versions]), ". ".join(versions)) == {0: False, 1: True}


def test_an_item_that_repeats_its_own_wording_is_found(spark):
    assert found(spark, BOXES, f"So it goes. {BOXES} The end.", "Then the box number was lost.") == {0: False}


def test_plain_copies_are_found_in_any_letters(spark):
    assert found(spark, TRAIN, f"SO. {TRAIN.upper()} AND SO ON", f"so. {TRAIN.lower()} and so on", TRAIN.title()) == {0: False, 1: False, 2: False}


def test_items_made_mostly_of_numbers_are_found(spark):
    short, long = "What is 15% of 80?", "Add up 12, 7, 31, 44, 5, 68, 90, 23, 11 and 6, then halve it."
    assert found(spark, short, f"Tell me: {short} Quick!", "What is 20% of 90?") == {0: False}
    assert found(spark, long, f"Tell me. {long} Quick!", "Add up 1, 2, 3, 4, 5, 6, 7, 8, 9 and 10, then rest.") == {0: False}


def test_new_values_are_found_where_numbers_leave_few_templates(spark):
    item = "Sort 5, 3, 8, 1, 9, 2, 7, 4, 6 and 10, and then say which of them all stands in the middle"
    assert found(spark, item, item.replace("5, 3, 8, 1, 9, 2, 7, 4, 6 and 10", "15, 13, 18, 11, 19, 12, 17, 14, 16 and 20")) == {0: True}


def test_one_value_must_not_become_several(spark):
    item = "Anna has 40 blue pens and 12 red pens, Paul takes 40 of them away and Anna gives 12 more to Paul"
    consistent = item.replace("40", "55").replace("12", "31").replace("Anna", "Olga").replace("Paul", "Igor")
    torn = "Olga has 55 blue pens and 31 red pens, Igor takes 56 of them away and Vera gives 32 more to Juri"
    assert found(spark, item, f"So. {consistent}", f"So. {torn}", f"So. {item}") == {0: True, 2: False}


def test_short_items_are_found_word_for_word(spark):
    assert found(spark, "Name three moons", "Please: name three moons!", "Name four moons", "three moons name") == {0: False}
    assert found(spark, "Add 12", "add 12.", "add 13.", "") == {0: False}
