"""Build the source tables from the nineteen normalised relations of a library database.

Eight relations map directly to source tables. The others are:

- ``bib (id, marc, edit_date)``, ``bib_summary (id, title, author, isbn)`` and ``bib_attr (id, attrs)``
- ``item``, which is ``item_copy`` without ``part_id``, and ``item_part (target_copy, part)``
- ``metarecord (id, master_record)`` and ``metarecord_source (metarecord, source)``
- ``item_status`` and ``item_location (id, name)``, ``volume_prefix`` and ``volume_suffix (id, label)``
"""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from shelfmetrics.operators.joins import lookup, union_all

_LABEL_RELATIONS = {
    "status": "item_status",
    "location": "item_location",
    "prefix": "volume_prefix",
    "suffix": "volume_suffix",
}


def fold(table: str, read: Callable[[str], DataFrame]) -> DataFrame:
    """Build one denormalised source table, using ``read`` to load each relation by name.

    An item can belong to multiple parts, so the links go in ``item_part_map`` and its ``part_id`` is null.
    """
    if table == "bib_record":
        summaries = read("bib_summary").withColumnRenamed("isbn", "summary_isbn")
        return (
            read("bib")
            .join(summaries, "id", "left")
            .join(read("bib_attr"), "id", "left")
        )
    if table == "item_copy":
        return read("item").withColumn("part_id", lit(None).cast("bigint"))
    if table == "item_part_map":
        return read("item_part").select("part", "target_copy")
    if table == "metarecord_map":
        master_records = read("metarecord").withColumnRenamed("id", "metarecord")
        return lookup(read("metarecord_source"), master_records, "metarecord", "left")
    if table == "code_label":
        return union_all(
            [
                read(relation)
                .toDF("id", "label")
                .select("id", lit(kind).alias("kind"), "label")
                for kind, relation in _LABEL_RELATIONS.items()
            ]
        )
    return read(table)
