from pyspark.sql import functions as F

from tickerpulse.llm.contamination import ItemIndex, mark_contaminated
from tickerpulse.llm.licences import licence_notices
from tickerpulse.llm.toxicity import fold, learn_lexicon, toxicity

WORDS = [f"word{i}" for i in range(5000)]


def leaks(spark, docs, items, **options):
    docs = spark.createDataFrame(docs, "doc_id long, text string, item_id string")
    items = spark.createDataFrame(items, "item_id long, text string")
    found = mark_contaminated(docs, items, **options)
    assert found.columns == ["doc_id", "text", "item_id", "benchmark_items"]
    return {row.doc_id: [tuple(item) for item in row.benchmark_items] for row in found.collect()}


def test_items_are_found_anywhere_in_long_texts(spark):
    items = [(1, " ".join(WORDS[100:120])), (2, " ".join(WORDS[300:400])), (3, " ".join(WORDS[4000:4005])),
             (4, "word1 word2"), (5, None), (6, "")]
    near = WORDS[300:400]
    near[50] = "changed"  # five of 96 shingles go
    docs = [(1, " ".join(WORDS), "x"), (2, " ".join(WORDS[:110]), "x"), (3, "A " + " ".join(near).upper(), "x"),
            (4, None, "x"), (5, "", "x"), (6, " ".join(WORDS[4000:4005]), None)]
    found = leaks(spark, docs, items)
    assert found == {1: [(1, 16, 16), (2, 96, 96), (3, 1, 1), (4, 1, 1)], 2: [(4, 1, 1)], 3: [(2, 91, 96)], 4: [], 5: [],
                     6: [(3, 1, 1)]}
    assert leaks(spark, docs, items, items_per_scan=2) == found
    assert leaks(spark, docs, []) == {i: [] for i in range(1, 7)}


def test_short_items_are_never_missed():
    index = ItemIndex([(place, " ".join(WORDS[place:place + 1 + place % 6])) for place in range(3000)] + [(-1, " ")])
    found = index.search(" ".join(WORDS), 75)
    assert [item for item, _, _ in found] == list(range(3000))
    assert index.search("word1 word3 word2", 75) == [] and index.search("x WORD0 y", 75) == [(0, 1, 1)]


def test_folding_undoes_disguises():
    assert fold("An 1D10T, Іdіоt! ïdiot 2024 $cum") == ["an", "idiot", "idiot", "idiot", "2024", "scum"]
    assert fold(None) == fold(" .,") == []


def test_toxicity_scores(spark):
    # made-up sentences with insults, for the test
    texts = [(1, "you are an idiot and a loser"), (2, "you are an 1d10t and a l0ser"), (3, "what a fine day"),
             (4, "an idiot proof plan for sore loser types"), (5, None), (6, ""), (7, "zorbing and zorbed")]
    docs = spark.createDataFrame(texts, "doc_id long, text string")
    score = toxicity("text", {"idiot ": 4.0, "loser ": 4.0, "zorb": 5.0})
    found = {row.doc_id: row.score for row in docs.select("doc_id", score.alias("score")).collect()}
    assert found[1] == found[2] > 0.9 and found[7] > 0.9
    assert found[3] == found[4] == found[5] == found[6] < 0.1


def test_lexicon_learns_what_sets_toxic_documents_apart(spark):
    # "grunk" stands for an insult; invented for the test
    clean = [(f"a plain text about topic{i}", 0) for i in range(60)]
    toxic = [(f"a plain grunk{'abcdefgh'[i % 8]} about topic{i}", 1) for i in range(16)]
    rows = spark.createDataFrame(clean + toxic + [(None, 0), ("grunk", None)], "text string, toxic int")
    learned = learn_lexicon(rows)
    assert "grunk" in learned and not any(term.startswith(("topi", "abou", "plai")) for term in learned)
    assert learn_lexicon(rows.limit(0)).keys() == {term for term in learned if term != "grunk"}


def test_insults_of_a_rare_language_are_learned(spark):
    # made-up words in two made-up languages; "vrelk" and "grunk" stand for insults
    def text(language, number, insult=""):
        words = [f"{language}{(number * 7 + place * place) % 90}" for place in range(60)]
        return " ".join(words[:30] + [insult + "abcdefgh"[(number + place) % 8] for place in range(4) if insult] + words[30:])

    clean = [(i, text("x", i), 0) for i in range(700)] + [(i, text("y", i), 0) for i in range(700, 800)]
    # the rare language uses the insult's letters now and then without offence
    clean += [(i, text("y", i) + " vrelkish", 0) for i in range(800, 808)]
    toxic = [(i, text("x", i, "grunk"), 1) for i in range(1000, 1090)] + [(i, text("y", i, "vrelk"), 1) for i in range(1090, 1114)]
    rows = spark.createDataFrame(clean + toxic, "doc_id long, text string, toxic int")
    lexicon = learn_lexicon(rows.where("doc_id % 3 != 1"))
    scored = rows.where("doc_id % 3 = 1").select("toxic", (toxicity("text", lexicon) >= 0.7).alias("found"))
    assert {(row.toxic, row.found) for row in scored.distinct().collect()} == {(0, False), (1, True)}


def test_licence_notices(spark):
    texts = [(1, "Some text. Released under the MIT License.\nMore text."),
             (2, "Licensed under the Apache License, Version 1.1"), (3, "He lost his driving license in May."),
             (4, None), (5, ""), (6, "This work is licensed under the GNU General Public License, version 2. Bye")]
    docs = spark.createDataFrame(texts, "doc_id long, text string")
    found = docs.select("doc_id", F.explode(licence_notices("text")).alias("n")).select("doc_id", "n.*").collect()
    assert [(row.doc_id, row.licence, row.added, row.missing) for row in found] == [
        (1, "MIT", 0, 0), (2, "Apache", 0, 0), (6, "GPL", 0, 0)]
    assert all(row.saved > 0.3 for row in found)


def licences_in(spark, *texts):
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    rows = docs.select("doc_id", licence_notices("text").alias("found")).orderBy("doc_id").collect()
    return [[(one.licence, one.added, one.missing) for one in row.found] for row in rows]


def test_notices_broken_over_lines(spark):
    mit = """/*
 * Permission is hereby granted, free of charge, to any person obtaining a copy
 * of this software and associated documentation files (the "Software"), to deal
 * in the Software without restriction, including without limitation the rights
 */"""
    bsd = """# Copyright (c) Some Body. All rights reserved.
#
# Redistribution and use in source and binary forms, with or without
# modification, are permitted provided that the following conditions are met:"""
    gpl = """-- This program is free software: you can redistribute it and/or modify
-- it under the terms of the GNU General Public License as published by
-- the Free Software Foundation, either version 3 of the License, or"""
    share = "This work is licensed under a Creative Commons Attribution-\n// ShareAlike 4.0 International License."
    assert licences_in(spark, mit, bsd, gpl, share, mit.replace("\n", "\r\n").upper()) == [
        [("MIT", 0, 0)], [("BSD", 0, 0)], [("GPL", 0, 0)], [("CC-BY-SA", 0, 0)], [("MIT", 0, 0)]]


def test_every_notice_of_a_sentence_is_found(spark):
    both = "Released under the MIT License and licensed under the Apache License, Version 2.0."
    filler = " ".join(WORDS)
    lesser = "This work is licensed under the GNU Lesser General Public License, version 3."
    assert licences_in(spark, both, f"{filler} {both[:-1]} {filler}", lesser) == [
        [("MIT", 0, 0), ("Apache", 0, 0)]] * 2 + [[("LGPL", 0, 0)]]
