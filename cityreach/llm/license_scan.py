"""License notices in texts by diagonal voting.

Every pair of neighbouring words of every text is joined with the same pairs in the notices. Pairs that
stem from one copy of a notice have the same difference between both positions, its diagonal. A word
added to or missing from a copy moves the rest to a neighbouring diagonal; such neighbours are merged.
The share of a notice's pairs that a place has decides whether the notice stands there. Then the place is verified: it must
have the pairs that tell the license from its other versions, and none that belong to a related license.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cityreach.llm.words import ALPHANUMERIC, chunks, hash_words, ngrams
from cityreach.session import ship_kernels

#: Short phrases and their labels; they count only where they stand word for word.
PHRASES = {"cc by": "cc-by", "general public license": "gpl", "all rights reserved": "reserved"}

#: Well-known notices and their labels; small changes are tolerated.
NOTICES = [
    ("apache-2.0", "Licensed under the Apache License, Version 2.0"),
    ("apache-2.0", "you may not use this file except in compliance with the License. You may obtain a copy of the License at"),
    ("mit", "Released under the MIT License"),
    ("mit", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
            "documentation files, to deal in the Software without restriction"),
    ("bsd", "Redistribution and use in source and binary forms, with or without modification, are permitted provided that "
            "the following conditions are met"),
    ("gpl-3.0", "licensed under the GNU General Public License, version 3"),
    ("gpl-3.0", "under the terms of the GNU General Public License as published by the Free Software Foundation, either "
                "version 3 of the License, or (at your option) any later version"),
    ("mpl-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0"),
    ("cc-by-nc-4.0", "Licensed under CC BY-NC 4.0"),
    ("cc-by-nc-4.0", "Creative Commons Attribution-NonCommercial 4.0 International License"),
]
#: The words in a license's notices that name its version; a copy must have them where the notice does.
VERSIONS = {"apache-2.0": "version 2", "gpl-3.0": "version 3", "mpl-2.0": "2 0", "cc-by-nc-4.0": "4 0"}
#: Words that go on as another license does.
RELATED = {
    "gpl-3.0": ["GNU Lesser", "GNU Library", "GNU Affero"],
    "cc-by-nc-4.0": ["NC SA", "NC ND", "NonCommercial ShareAlike", "NonCommercial NoDerivatives", "NonCommercial NoDerivs"],
}
# Diagonals this close belong to one copy: so many words may be added or missing between two pairs.
NEAR = 3
# Share of a notice's word pairs that a copy must have.
LEAST_SHARE = 0.75


def _pairs(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    words = hash_words(texts, ALPHANUMERIC)
    return ngrams(words.hashes, 2).view(np.int64), words.at


def _templates(spark: SparkSession) -> DataFrame:
    """(pair, at, notice, label, pairs, exact, versioned, sign): a few hundred rows from the constants above.

    ``sign`` is 1 for the pair that names the version, which a ``versioned`` notice has, 2 for pairs of related licenses, else 0.
    """
    notices = [(label, text, True) for text, label in PHRASES.items()] + [(*notice, False) for notice in NOTICES]
    found, at = _pairs(pa.array([text for _, text, _ in notices]))
    rows = []
    for i, (label, text, exact) in enumerate(notices):
        pairs = found[at[i]:at[i + 1] - 1].tolist()
        version = int(_pairs(pa.array([VERSIONS[label]]))[0][0]) if label in VERSIONS else None
        common = (i, label, len(pairs), exact, int(version in pairs))
        rows += [(pair, k, *common, int(pair == version)) for k, pair in enumerate(pairs)]
        words = hash_words(pa.array([text]), ALPHANUMERIC).hashes.tolist()
        for related in RELATED.get(label, []):
            first = int(hash_words(pa.array([related]), ALPHANUMERIC).hashes[0])
            if first in words:
                rows.append((int(_pairs(pa.array([related]))[0][0]), words.index(first), *common, 2))
    return spark.createDataFrame(
        rows, "pair long, at int, notice int, label string, pairs int, exact boolean, versioned int, sign int")


def _word_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in chunks(batches, "text"):
        found, at = _pairs(batch.column("text"))
        # the last word of a text has no pair
        kept = np.ones(at[-1], bool)
        kept[at[1:][at[1:] > at[:-1]] - 1] = False
        ends = np.concatenate(([0], np.cumsum(kept)))[at]
        values = found[kept[:len(found)]]
        yield pa.RecordBatch.from_arrays(
            [batch.column("row"), pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(values))], ["row", "pairs"])


def _counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in chunks(batches, "text"):
        counts = np.diff(hash_words(batch.column("text"), ALPHANUMERIC).at)
        yield pa.RecordBatch.from_arrays([batch.column("id"), batch.column("row"), pa.array(counts)], ["id", "row", "n_words"])


def find_notices(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """(id, n_words, places), one row per row of ``docs``.

    Words are runs of ASCII letters and digits and of characters beyond ASCII; A-Z count as a-z. ``places``
    lists structs (start, end, label, exact, share) by start: the words a notice covers, the end exclusive,
    from 0. Null and empty texts have 0 words and no places; rows with the same id and text have the same.
    """
    ship_kernels()
    rows = docs.select(F.col(id_column).alias("id"), F.coalesce(F.col(text_column).cast("string"), F.lit("")).alias("text"))
    rows = rows.withColumn("row", F.xxhash64("text"))
    # one row per text could repeat its votes
    hits = (rows.select("row", "text").mapInArrow(_word_pairs, "row long, pairs array<long>")
            .select("row", F.posexplode("pairs").alias("word", "pair"))
            .join(F.broadcast(_templates(docs.sparkSession)), "pair"))
    own = F.when(F.col("sign") < 2, F.col("word"))
    votes = hits.groupBy("row", "notice", (F.col("word") - F.col("at")).alias("diagonal")).agg(
        F.countDistinct(own).alias("votes"), F.min(own).alias("low"), F.max(own).alias("high"), F.bit_or("sign").alias("signs"),
        *(F.first(c).alias(c) for c in ("label", "pairs", "exact", "versioned")))
    exact = votes.where("exact and votes = pairs").withColumn("share", F.lit(1.0))

    order = Window.partitionBy("row", "notice").orderBy("diagonal", "low")
    apart = F.coalesce(F.col("diagonal") - F.lag("diagonal").over(order) > NEAR, F.lit(True))
    merged = (votes.where("not exact").withColumn("copy", F.sum(apart.cast("int")).over(order))
              .groupBy("row", "notice", "copy").agg(
                  F.sum("votes").alias("votes"), F.min("low").alias("low"), F.max("high").alias("high"),
                  F.bit_or("signs").alias("signs"),
                  *(F.first(c).alias(c) for c in ("label", "pairs", "exact", "versioned"))))
    # a place much longer than the notice is no copy of it, however many pairs it has
    close = merged.where((F.col("votes") >= LEAST_SHARE * F.col("pairs")) & (F.col("signs") == F.col("versioned"))
                         & (F.col("high") - F.col("low") < F.col("pairs") * 1.5 + NEAR))
    close = close.withColumn("share", F.least(F.lit(1.0), F.col("votes") / F.col("pairs")))

    place = F.struct(F.col("low").alias("start"), (F.col("high") + 2).alias("end"), "label", "exact", "share")
    places = exact.unionByName(close, allowMissingColumns=True).groupBy("row").agg(
        F.array_sort(F.collect_list(place)).alias("places"))
    counted = rows.mapInArrow(_counted, f"id {docs.schema[id_column].dataType.simpleString()}, row long, n_words long")
    none = F.array().cast(places.schema["places"].dataType)
    return counted.join(places, "row", "left").select(
        F.col("id").alias(id_column), "n_words", F.coalesce("places", none).alias("places"))
