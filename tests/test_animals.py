"""The metadata and animal jobs, checked against the standard library's JSON parser."""

import json
import re
from collections import Counter, defaultdict
from pathlib import Path

import pytest

from tallyworks.jobs import animals
from tallyworks.operators.metadata import KEY_ALIASES, POSITIONAL_KEYS
from tallyworks.plans import animals as queries
from tallyworks.sources.tables import table_path
from tests.support import assert_same_rows, final_plan, read_csv_folder, read_rows

CANONICAL_KEYS = {
    alias: key for key, aliases in KEY_ALIASES.items() for alias in aliases
}


def parse_json_objects(text):
    try:
        parsed = json.loads(text, parse_constant=int)
    except (TypeError, ValueError):
        return None
    return (
        parsed
        if isinstance(parsed, list) and all(isinstance(item, dict) for item in parsed)
        else None
    )


def documents(data_dir):
    return {
        row["file_id"]: parse_json_objects(row["json_text"])
        for row in read_rows(data_dir, "animal_metadata")
    }


def read_json_records(data_dir):
    valid_docs = sorted(
        (file_id, objects)
        for file_id, objects in documents(data_dir).items()
        if objects
    )
    return [
        (file_id, record_no, record)
        for file_id, objects in valid_docs
        for record_no, record in enumerate(objects, start=1)
    ]


def as_text(value):
    return (
        value
        if value is None or isinstance(value, str)
        else json.dumps(value, separators=",:", ensure_ascii=False)
    )


def by_position(record):
    extra_fields = {
        key: value
        for key, value in list(record.items())[3:]
        if key not in POSITIONAL_KEYS
    }
    return dict(zip(POSITIONAL_KEYS, record.values())) | extra_fields


def by_alias(record):
    repaired = {}
    for key, value in record.items():
        repaired.setdefault(CANONICAL_KEYS.get(key, key), value)
    return repaired


def fields(data_dir):
    return [
        (file_id, record_no, key_no, key, as_text(value))
        for file_id, record_no, record in read_json_records(data_dir)
        for key_no, (key, value) in enumerate(record.items(), start=1)
    ]


def clean_name(name):
    return re.sub("[^A-Za-z0-9]", "", name or "")


def test_json_scan(spark, data_dir):
    assert_same_rows(
        queries.metadata_json_scan(spark, data_dir).collect(), fields(data_dir)
    )


def test_key_drift_parses_each_document_once(spark, data_dir):
    occurrences = defaultdict(list)
    for file_id, _, key_no, key, value in fields(data_dir):
        occurrences[key, key_no].append((file_id, value is None))
    expected = [
        (*key, len(uses), len(dict(uses)), sum(is_null for _, is_null in uses))
        for key, uses in occurrences.items()
    ]
    drift_df = queries.metadata_key_drift(spark, data_dir)
    assert_same_rows(drift_df.collect(), expected)
    assert final_plan(drift_df).count("from_json") == 1


@pytest.mark.parametrize(
    ("query", "repair", "keys"),
    [
        (queries.metadata_keys_by_position, by_position, POSITIONAL_KEYS),
        (queries.metadata_keys_by_alias, by_alias, KEY_ALIASES),
    ],
)
def test_repaired_columns(spark, data_dir, query, repair, keys):
    expected = [
        (
            file_id,
            record_no,
            *(as_text(repair(record).get(key)) for key in keys),
            len(repair(record).keys() - set(keys)),
        )
        for file_id, record_no, record in read_json_records(data_dir)
    ]
    assert_same_rows(query(spark, data_dir).collect(), expected)


@pytest.mark.parametrize(
    ("by", "repair"), [("position", by_position), ("alias", by_alias)]
)
def test_written_records_preserve_types_and_key_order(
    spark, awkward_dir, tmp_path, by, repair
):
    animals.repair_metadata(
        spark, table_path(awkward_dir, "animal_metadata"), str(tmp_path), by
    )
    lines = [
        line
        for part in Path(tmp_path, "metadata").glob("part-*")
        for line in part.read_bytes().splitlines()
    ]
    expected = [
        json.dumps(repair(record)) for _, _, record in read_json_records(awkward_dir)
    ]
    assert sorted(json.dumps(json.loads(line)) for line in lines) == sorted(expected)
    bad_files = [
        (file_id,)
        for file_id, objects in documents(awkward_dir).items()
        if objects is None
    ]
    assert_same_rows(spark.read.parquet(f"{tmp_path}/bad_files").collect(), bad_files)


def test_scan_accepts_folder_of_json_files(spark, tmp_path):
    folder = tmp_path / "in"
    folder.mkdir()
    # Synthetic inputs: a valid file with many escapes, a truncated file and an empty file.
    long_text = '\\"' * 200_000
    (folder / "good one é.json").write_text(
        json.dumps([{"b": 1, "a": long_text}], indent=2)
    )
    (folder / "cut.json").write_text('[{"b": ')
    (folder / "empty.json").write_text("")
    scanned_df = animals.scan_metadata(spark, str(folder), str(tmp_path / "out")).table
    assert sorted(scanned_df.drop("file_id").collect()) == [
        (1, 1, "b", "1"),
        (1, 2, "a", long_text),
    ]
    bad_files = spark.read.parquet(f"{tmp_path}/out/bad_files").collect()
    assert sorted(Path(row.file_path).name for row in bad_files) == [
        "cut.json",
        "empty.json",
    ]


def test_catalog(spark, data_dir):
    class_names = {
        row["class_number"]: row["class_type"]
        for row in read_rows(data_dir, "animal_classes")
    }
    metadata_by_name = defaultdict(list)
    for _, _, record in read_json_records(data_dir):
        metadata_by_name[clean_name(as_text(record.get("animal_name")))].append(
            by_alias(record)
        )
    entry_counts = Counter(
        (clean_name(row["animalname"]), row["class_type"])
        for row in read_rows(data_dir, "animals")
    )
    expected = []
    for (name, class_no), count in entry_counts.items():
        last_record = metadata_by_name[name][-1] if metadata_by_name[name] else {}
        details = [
            as_text(last_record.get(key))
            for key in ("habitat_type", "diet", "conservation_type")
        ]
        if name:
            expected.append(
                (
                    name,
                    class_no,
                    class_names.get(class_no),
                    count,
                    len(metadata_by_name[name]),
                    *details,
                )
            )
    assert_same_rows(queries.animal_catalog(spark, data_dir).collect(), expected)


def test_cleanup_summary(spark, data_dir):
    names = [row["animalname"] or "" for row in read_rows(data_dir, "animals")]
    objects = [record for _, _, record in read_json_records(data_dir)]
    renamed_count = sum(
        any(old != new for old, new in zip(record, POSITIONAL_KEYS))
        for record in objects
    )
    assert queries.animal_sources_cleanup(spark, data_dir).collect() == [
        ("animals", len(names), sum(name != clean_name(name) for name in names), 0),
        ("classes", len(read_rows(data_dir, "animal_classes")), 0, 0),
        (
            "metadata",
            len(objects),
            renamed_count,
            list(documents(data_dir).values()).count(None),
        ),
    ]


def test_name_cleaning_is_idempotent_and_preserves_header_and_input(spark, tmp_path):
    source = tmp_path / "in.csv"
    text = 'Legs,AnimalName\n04,"Sand-émo, 2"\n,--\n'
    source.write_text(text, encoding="utf-8")
    animals.clean_animal_names(spark, str(source), str(tmp_path / "once"))
    animals.clean_animal_names(spark, str(tmp_path / "once"), str(tmp_path / "twice"))
    expected = [{"Legs": "04", "AnimalName": "Sandmo2"}, {"Legs": "", "AnimalName": ""}]
    assert (
        read_csv_folder(tmp_path / "once")
        == read_csv_folder(tmp_path / "twice")
        == expected
    )
    with pytest.raises(ValueError, match="overlaps"):
        animals.clean_animal_names(spark, str(source), str(source))
    assert source.read_text(encoding="utf-8") == text
