"""Test strict JSON parsing and request validation. The malformed bodies are synthetic."""

import json
from random import Random
from urllib.parse import urlencode

from pyspark.sql.functions import col, isnull

from tests.compare import assert_rows, get_physical_plan
from tests.samples import event_body, make_df, requests, resource_body
from tillroll.functions.documents import parse_documents, parse_key_types
from tillroll.plans.ingest.repairs import repair_requests, request_repairs
from tillroll.sources.requests import (
    ENDPOINTS,
    EVENT_ENDPOINT,
    RESOURCE_ENDPOINT,
    filter_accepted_requests,
    rejected,
    validate_requests,
)


def parse(spark, texts):
    return parse_documents(make_df(spark, "body string", zip(texts)), "body", ["a"])


def parse_json_strict(text: str) -> dict | None:
    def reject_constant(token: str):
        raise ValueError(token)

    try:
        value = json.loads(
            text, parse_constant=reject_constant, parse_int=str, parse_float=str
        )
    except ValueError:
        return None
    return value if isinstance(value, dict) else None


def test_is_object_requires_single_well_formed_json_object(spark):
    valid = ["{}", ' \t{"a":\r\n1}\n', '{"a": "}{"}']
    invalid = [
        None,
        "",
        "null",
        "[{}]",
        '"{}"',
        "{'a': 1}",
        "{a: 1}",
        '{"a": 1,}',
        '{"a": NaN}',
    ]
    invalid += [
        '{"a": 01}',
        '{"a": 1.}',
        '{"a": "\n"}',
        '{"a": 1',
        "{} x",
        "{}{}",
        "{},{}",
        "{}]",
    ]
    df, document = parse(spark, valid + invalid)
    assert_rows(df.where(document.is_object()).select("body"), zip(valid))


def test_parser_matches_json_module_on_fuzzed_input(spark):
    original = (
        '{"a": -4.50e+3, "bb": [1, {"a": 2.0}, null], "ccc": "x\\": 1.0, \\"a\\": 2"}'
    )
    rng, texts = Random(0), set()
    for _ in range(3000):
        pos = rng.randrange(len(original) + 1)
        deleted = rng.randrange(3)
        texts.add(
            original[:pos]
            + rng.choice(["", *'{}[]",:\\ 0.e-'])
            + original[pos + deleted :]
        )
    df, document = parse(spark, texts)
    expected = {text: parse_json_strict(text) for text in texts}
    assert_rows(
        df.select("body", document.is_object(), document.text("a")),
        [
            (text, value is not None, (value or {}).get("a"))
            for text, value in expected.items()
        ],
    )


def test_text_fields_preserve_number_and_boolean_literals(spark):
    tokens = ["4.50", "0.0001", "1e3", "-0", "9" * 50, "true"]
    df, document = parse(spark, [f'{{"a" : {token}}}' for token in tokens])
    assert_rows(df.select(document.text("a")), zip(tokens))


def test_int32_accepts_only_integer_literals_in_range(spark):
    tokens = {"2147483647": 2**31 - 1, "-2147483648": -(2**31), "0": 0}
    tokens |= dict.fromkeys(["2147483648", '"5"', "5.0", "5e0", "true", "[5]", "null"])
    df, document = parse(spark, [f'{{"n": {token}}}' for token in tokens])
    assert_rows(
        df.select("body", document.int32("n"), document.is_int32_or_null("n")),
        [
            (f'{{"n": {token}}}', n, n is not None or token == "null")
            for token, n in tokens.items()
        ],
    )


def test_has_matches_top_level_keys_case_sensitively_including_null_values(spark):
    present = [
        '{"a": null}',
        '{"\\u0061": "x"}',
        '{"A": 1, "a": 2}',
        '{"a": 1, "a": 2}',
    ]
    df, document = parse(spark, [*present, '{"A": 1}', '{"b": {"a": 1}}', '{"a ": 1}'])
    assert_rows(df.where(document.has("a")).select("body"), zip(present))


def test_key_types(spark):
    cases = {
        "string": ['"5"'],
        "integer": ["5", "-" + "9" * 60],
        "float": ["5.0", "5e0", "9" * 30 + ".0"],
        "boolean": ["false"],
        "null": ["null"],
        "array": ["[]", '[1, "a"]'],
        "object": ["{}"],
    }
    expected = [
        (f'{{"a.b": {t}}}', {"a.b": kind})
        for kind, tokens in cases.items()
        for t in tokens
    ]
    df, types = parse_key_types(make_df(spark, "body string", expected), "body")
    assert_rows(df.select("body", types), expected)


def test_event_validation_reports_first_rejection_reason(spark):
    requests_df = requests(
        spark,
        event_body(event_id=None, duration=None, note="dropped"),
        "[]",
        event_body(duration=1.5)
        .replace("userId", "useId")
        .replace("eventId", "EventId"),
        event_body(duration="25"),
    )
    assert_rows(
        validate_requests(requests_df, EVENT_ENDPOINT).select(
            "request_id", "reason", "missing_keys"
        ),
        [
            (1, None, None),
            (2, "not_json_object", None),
            (3, "missing_keys", "eventId,userId"),
            (4, "bad_duration", None),
        ],
    )


def test_resource_requires_string_id_and_non_boolean_promotion_becomes_null(spark):
    bodies = [
        resource_body(key, promotion="true")
        for key in (" ", "", None, 7, 7.5, True, ["a"])
    ]
    valid_df = filter_accepted_requests(
        validate_requests(requests(spark, *bodies), RESOURCE_ENDPOINT)
    )
    assert_rows(valid_df.select("id", "promotion"), [(" ", None)])


def test_each_body_is_parsed_once(spark):
    valid_df = filter_accepted_requests(
        validate_requests(requests(spark, event_body()), EVENT_ENDPOINT)
    )
    assert get_physical_plan(valid_df).count("parseJson") == 1


def test_repair_recovers_valid_body_or_reports_unresolved_keys(spark):
    valid_body = event_body(item_price="0.0001")
    raw_body = valid_body.replace('"0.0001"', "0.0001")
    repairable = [
        f" [{raw_body}]",
        raw_body.replace('"', "'"),
        urlencode(json.loads(valid_body)),
        raw_body.replace("itemPrice", "Item_Price"),
        raw_body.replace(
            '"userId": "u"', '"details": {"userId": "u", "eventId": "inner"}'
        ),
        raw_body.replace("25", '"25"'),
        raw_body.replace("25", "25.0"),
    ]
    all_keys = ",".join(EVENT_ENDPOINT.document.names)
    unrepairable = {
        raw_body.replace("25", "2147483648"): "duration",
        raw_body.replace("25", "2.5"): "duration",
        raw_body.replace("userId", "buyer"): "userId",
        **dict.fromkeys([f"[{raw_body}, {raw_body}]", raw_body[:-9], None], all_keys),
    }
    rejected_df = rejected(
        validate_requests(requests(spark, *repairable, *unrepairable), EVENT_ENDPOINT)
    )
    expected_body = json.dumps(json.loads(valid_body), separators=(",", ":"))
    assert_rows(
        repair_requests(rejected_df, EVENT_ENDPOINT).select(
            "repaired_body", "unresolved_keys"
        ),
        [(expected_body, None)] * len(repairable)
        + [(None, keys) for keys in unrepairable.values()],
    )


def test_repair_preserves_values_and_ignores_unrelated_nested_objects(spark):
    valid_body = resource_body(
        "r", name="Rock 'n': 2 hits, \"x\": 3", promotion="maybe"
    )
    nested_id_body = valid_body.replace('"id": "r"', '"owner": {"id": "USR.9"}')
    rejected_df = rejected(
        validate_requests(
            requests(spark, valid_body.replace('"id"', '"ID"'), nested_id_body),
            RESOURCE_ENDPOINT,
        )
    )
    assert_rows(
        repair_requests(rejected_df, RESOURCE_ENDPOINT).select(
            "repaired_body", "unresolved_keys"
        ),
        [
            (json.dumps(json.loads(valid_body), separators=(",", ":")), None),
            (None, "id"),
        ],
    )


def test_repaired_bodies_pass_validation(spark, data_dir):
    repairs = request_repairs(spark, str(data_dir / "sf0.1")).where(
        isnull("unresolved_keys")
    )
    for endpoint in ENDPOINTS:
        bodies = repairs.where(col("endpoint") == endpoint.name).select("repaired_body")
        assert_rows(
            validate_requests(bodies.toDF("body"), endpoint)
            .select("reason")
            .distinct(),
            [(None,)],
        )
