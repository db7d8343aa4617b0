import json

import pytest
from pyspark.errors import PySparkException

from standledger import CatalogueError, Rules, load_rules
from standledger.catalogue import (
    default_catalogue,
    formats,
    from_document,
    read_catalogue_folder,
)
from standledger.catalogue.default import get_default_document
from standledger.catalogue.validation import find_validation_errors
from tests import sample
from tests.compare import assert_same_rows


@pytest.fixture
def file(tmp_path):
    def write_catalogue(text):
        path = tmp_path / "catalogue.json"
        path.write_text(text, encoding="utf-8")
        return str(path)

    return write_catalogue


def test_default_catalogue_is_complete_and_valid(spark):
    rules = load_rules(spark)
    assert (len(rules.fluxes), len(rules.flux_collections)) == (50, 29)
    assert (len(rules.stock_changes["star"]), len(rules.pool_indicators)) == (27, 10)
    assert len(get_default_document()["pool_collections"]) == 49
    assert find_validation_errors(default_catalogue(spark)).isEmpty()


def test_catalogue_round_trips_through_json(spark):
    document = formats.to_documents(default_catalogue(spark)).first().document
    assert json.dumps(json.loads(document)) == json.dumps(get_default_document())


def test_catalogue_file_fully_replaces_default_and_preserves_order(spark, file, rules):
    loaded = load_rules(
        spark, file("\ufeff" + json.dumps({"comment": 1, **sample.CATALOGUE}))
    )
    assert loaded == rules
    assert loaded.fingerprint() == rules.fingerprint() != Rules().fingerprint()
    assert [(r.id, r.name) for r in loaded.fluxes] == [
        (1, "Growth"),
        (2, "Emit"),
        (3, "Harvest"),
    ]


def test_sections_may_be_empty_or_missing(spark, file):
    assert load_rules(spark, file('{"fluxes": {}, "stock_changes": null}')) == Rules()


@pytest.mark.parametrize(
    "text", ["", '{"fluxes": ', "{} trailing", '{"fluxes": ["a"]}', "[1]"]
)
def test_malformed_catalogue_error_includes_file_name(spark, file, text):
    with pytest.raises(CatalogueError, match="catalogue.json"):
        load_rules(spark, file(text))


def test_catalogue_folder_error_identifies_malformed_file(spark, file, tmp_path):
    file("{'fluxes': {}}")
    with pytest.raises(PySparkException, match="catalogue.json is not valid JSON"):
        read_catalogue_folder(spark, str(tmp_path)).collect()


def test_duplicate_key_keeps_first_position_and_last_value(spark, file, tmp_path):
    file('{"pool_indicators": {"A": "x", "B": null, "A": "z"}}')
    entries_df = formats.describe(read_catalogue_folder(spark, str(tmp_path)))
    assert_same_rows(
        entries_df.select("name", "target", "position"), [("A", "z", 1), ("B", None, 2)]
    )


INVALID_CATALOGUE = {
    "pool_collections": {"Gas": ["CO2", None], "Soil": [], "SOIL": [], "Ørken": None},
    "fluxes": {
        "Pattern": {"source": "Combined", "from": "G%", "to": "soil"},
        "Yearly": {"source": "Yearly", "from": "Gas"},
        "Fine": {"source": "DISTURBANCE", "from": "øRKEN", "to": "any"},
    },
    "flux_collections": {"Some": ["Fine", "fine", "Yearly", "Fine"]},
    "stock_changes": {"Odd": {"*": ["Some"], "-": ["some", "Some"]}},
}


def test_reports_validation_errors(spark):
    assert_same_rows(
        find_validation_errors(from_document(spark, "draft", INVALID_CATALOGUE)).select(
            "name", "problem", "target"
        ),
        [
            ("Pattern", "unknown_collection", "G%"),
            ("Pattern", "ambiguous_collection", "soil"),
            ("Yearly", "unknown_change_type", "Yearly"),
            ("Yearly", "unknown_collection", None),
            ("Some", "unknown_flux", "fine"),
            ("Odd", "unknown_sign", "*"),
            ("Odd", "unknown_flux_collection", "some"),
        ],
    )


def test_invalid_rules_are_skipped_with_warning_or_raise_in_strict_mode(
    spark, file, caplog
):
    path = file(json.dumps(INVALID_CATALOGUE))
    rules = load_rules(spark, path)
    assert "unknown_change_type" in caplog.text
    assert [(rule.id, rule.name, rule.annual) for rule in rules.fluxes] == [
        (1, "Fine", False)
    ]
    assert rules.stock_changes_of_fluxes("star")[0].terms == (("Fine", -1),)
    with pytest.raises(CatalogueError, match="ambiguous_collection"):
        load_rules(spark, path, strict=True)
