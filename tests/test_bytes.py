"""The byte-level helpers, without Spark. All input, damaged or not, is made up for the tests."""

from __future__ import annotations

import random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from sectorsift.functions import descent
from sectorsift.functions.addresses import MIN_MARGIN_BYTES, find_addresses
from sectorsift.functions.containers import Cursor, iter_chunks, inflate, unpack
from sectorsift.functions.descent import (
    DEFAULT_RULES,
    ScanRules,
    ScanWindow,
    finish,
    scan_bytes,
    scan_view,
)
from tests import brute_force
from tests.builders import (
    GZIP_HEADER,
    MESSAGE,
    make_gzip,
    make_mailbox,
    md5,
    make_nested_container,
    make_zip,
)

NESTED_GZIP_PAYLOAD = bytes(16) + make_gzip(MESSAGE) + bytes(256)
BOB_EMAIL_FINDING = "email bob@example.org"

email_like_bytes = st.lists(
    st.sampled_from(
        [
            b"@",
            b".",
            b"a",
            b"bc",
            b"1",
            b"_",
            b"-",
            b" ",
            b"\xff",
            b"@b.cc",
            b"x" * 63,
            b"y." * 126,
        ]
    ),
    max_size=60,
).map(b"".join)
container_parts = st.sampled_from(
    [
        b"\x1f\x8b\x08",
        GZIP_HEADER,
        make_zip(NESTED_GZIP_PAYLOAD)[:26],
        make_zip(NESTED_GZIP_PAYLOAD),
    ]
)


def scan_to_lines(data: bytes, **rules) -> list[str]:
    findings = scan_bytes(data, ScanRules(**rules))
    return sorted(
        f"{brute_force.format_location(prefix, offset)} {kind} {artifact}"
        for prefix, offset, kind, artifact, *_ in findings
    )


def split_into_chunks(data: bytes, size: int) -> list[bytes]:
    return [data[start : start + size] for start in range(0, len(data), size)]


def scan_in_parts(data: bytes, part_size: int, chunk_size: int) -> list[tuple]:
    findings = []
    for start in range(0, len(data), part_size):
        end = min(start + part_size, len(data))
        window_start = max(0, start - MIN_MARGIN_BYTES)
        window_end = end + MIN_MARGIN_BYTES
        window = ScanWindow(
            window_start,
            data[window_start:window_end],
            start - window_start,
            end - window_start,
            window_end < len(data),
        )
        for finding in scan_view(window, DEFAULT_RULES):
            _, offset, kind, artifact, *_ = finding
            if artifact:
                findings.append(finding)
            else:
                findings += finish(
                    kind,
                    offset,
                    split_into_chunks(data[offset:], chunk_size),
                    DEFAULT_RULES,
                )
    return sorted(findings)


@pytest.mark.parametrize(
    "data, expected",
    [
        (
            "é ann@example.com.\0B.c+d@x.org a@b @x.com".encode(),
            ["20 email B.c+d@x.org", "3 email ann@example.com"],
        ),
        (b"x" * 100 + b"@a.bc", [f"36 email {'x' * 64}@a.bc"]),
        (
            bytes(100) + make_gzip(MESSAGE),
            [f"100 gzip {md5(MESSAGE)}", f"100-GZIP-4 {BOB_EMAIL_FINDING}"],
        ),
        (
            make_zip(NESTED_GZIP_PAYLOAD),
            [
                f"0 zip {md5(NESTED_GZIP_PAYLOAD)}",
                f"0-ZIP-16 gzip {md5(MESSAGE)}",
                f"0-ZIP-16-GZIP-4 {BOB_EMAIL_FINDING}",
            ],
        ),
        (make_gzip(b"") + make_zip(b"") + make_zip(b"stored", method=0), []),
        (GZIP_HEADER + b"\xff" * 8, ["0 gzip corrupt"]),
        (b"\x1f\x8b\x08\x20", ["0 gzip corrupt"]),
        (b"\x1f\x8b\x08", ["0 gzip truncated"]),
        (
            make_gzip(MESSAGE)[:31],
            ["0 gzip truncated", f"0-GZIP-4 {BOB_EMAIL_FINDING}"],
        ),
        (
            make_gzip(MESSAGE)[:-8],
            [f"0 gzip {md5(MESSAGE)}", f"0-GZIP-4 {BOB_EMAIL_FINDING}"],
        ),
        (
            make_gzip(MESSAGE, level=0),
            [
                f"0 gzip {md5(MESSAGE)}",
                f"0-GZIP-4 {BOB_EMAIL_FINDING}",
                f"19 {BOB_EMAIL_FINDING}",
            ],
        ),
        (make_zip(MESSAGE, flags=1), ["0 zip unsupported"]),
        (make_zip(MESSAGE, flags=1)[:30], ["0 zip truncated"]),
    ],
)
def test_scan_bytes_returns_expected_findings(data, expected):
    assert scan_to_lines(data) == expected


def test_drops_stop_listed_payload_and_nested_findings():
    assert DEFAULT_RULES.stop_hashes == {brute_force.STOP_HASH}
    assert scan_to_lines(make_zip(NESTED_GZIP_PAYLOAD), stop_hashes={md5(MESSAGE)}) == [
        f"0 zip {md5(NESTED_GZIP_PAYLOAD)}"
    ]
    assert (
        scan_to_lines(
            make_zip(NESTED_GZIP_PAYLOAD), stop_hashes={md5(NESTED_GZIP_PAYLOAD)}
        )
        == []
    )


@pytest.mark.parametrize(
    "n_layers, n_containers, n_emails", [(8, 8, 1), (9, 9, 0), (10, 9, 0)]
)
def test_reports_containers_at_max_depth_without_recursing(
    n_layers, n_containers, n_emails
):
    kinds = [
        finding[2]
        for finding in scan_bytes(
            make_nested_container(b"deep@example.org\n", n_layers), DEFAULT_RULES
        )
    ]
    assert (kinds.count("gzip"), kinds.count("email")) == (n_containers, n_emails)


def test_reports_findings_for_each_duplicate_archive():
    data = b"ann@example.com " + make_gzip(MESSAGE)[:31]
    for _ in range(4):
        padded = data + bytes(2000)
        data = (
            make_gzip(padded)
            + make_zip(padded)
            + make_gzip(NESTED_GZIP_PAYLOAD)
            + make_gzip(padded)
            + b" bob@example.org"
        )
    assert sorted(scan_bytes(data, DEFAULT_RULES)) == sorted(
        finding[1:] for finding in brute_force.scan("", data)
    )


def test_duplicate_payloads_in_decompression_bomb_are_scanned_once_per_layer(
    monkeypatch,
):
    data, unpack_calls = MESSAGE, []
    for _ in range(4):
        data = make_gzip(data + bytes(2000)) * 16
    monkeypatch.setattr(
        descent, "unpack", lambda *args: unpack_calls.append(1) or unpack(*args)
    )
    assert (
        sum(
            finding[2] == "email"
            for finding in scan_bytes(make_gzip(data), DEFAULT_RULES)
        )
        == 16**4
    )
    assert len(unpack_calls) == 1 + 4 * 16


def test_disabling_scanner_skips_its_containers_and_their_contents():
    assert scan_to_lines(make_zip(NESTED_GZIP_PAYLOAD), scanners=("email", "zip")) == [
        f"0 zip {md5(NESTED_GZIP_PAYLOAD)}"
    ]


@pytest.mark.parametrize(
    "rules",
    [
        {"scanners": ("email", "rar")},
        {"scanners": ()},
        {"scanners": "zip"},
        {"max_depth": -1},
    ],
)
def test_rejects_invalid_scan_rules(rules):
    with pytest.raises(ValueError):
        ScanRules(**rules)


def test_output_size_limit_is_inclusive():
    assert unpack("gzip", Cursor([make_gzip(MESSAGE)]), len(MESSAGE)) == ("ok", MESSAGE)
    assert unpack("gzip", Cursor([make_gzip(MESSAGE)]), len(MESSAGE) - 1) == (
        "too_large",
        MESSAGE[:-1],
    )


def test_preserves_bytes_decoded_before_corruption():
    rng = random.Random(1)
    stream = make_gzip(make_mailbox(150), memory=1)
    for _ in range(300):
        offset = rng.randrange(10, len(stream))
        corrupted = stream[:offset] + rng.randbytes(200)
        status, payload = unpack("gzip", Cursor(iter_chunks(corrupted, 0)))
        expected_status, expected_prefix = brute_force.unpack(corrupted, 0, "gzip")
        assert status == expected_status and payload.startswith(expected_prefix)
        assert (status, payload) == unpack("gzip", Cursor([corrupted]))
        assert (status, payload) == unpack(
            "gzip", Cursor(split_into_chunks(corrupted, rng.choice([1, 7, 512])))
        )


def test_cursor_stops_at_end_of_stream():
    cursor = Cursor(split_into_chunks(make_gzip(MESSAGE)[10:] + b"rest", 5))
    assert inflate(cursor, 1000) == ("ok", MESSAGE)
    assert cursor.take(12)[8:] == b"rest"


@settings(max_examples=500, deadline=None)
@given(email_like_bytes)
def test_find_addresses_matches_reference_regex(data):
    assert list(find_addresses(data)) == brute_force.addresses(data)


@settings(max_examples=300, deadline=None)
@given(
    st.lists(
        st.tuples(email_like_bytes.map(lambda text: text[:400]), st.integers(1, 40)),
        max_size=4,
    ),
    st.integers(40, 3000),
)
def test_splitting_input_preserves_findings(repeats, part_size):
    data = b"".join(text * count for text, count in repeats)
    assert scan_in_parts(data, part_size, 700) == sorted(
        finding[1:] for finding in brute_force.scan("", data)
    )


@pytest.mark.parametrize(
    "link",
    [b"@b.cc", b"a@b.cc-", b"@" + b"d" * 253 + b"." + b"e" * 24, b"x" * 64 + b"@b.cc_"],
)
@pytest.mark.parametrize("part_size, chunk_size", [(997, 1), (4096, 5000)])
def test_long_runs_of_concatenated_addresses_match_brute_force(
    link, part_size, chunk_size
):
    data = b" a" + link * (20_000 // len(link)) + b" last@example.org"
    assert scan_in_parts(data, part_size, chunk_size) == sorted(
        finding[1:] for finding in brute_force.scan("", data)
    )


@settings(max_examples=300, deadline=None)
@given(st.lists(st.binary(max_size=40) | container_parts))
def test_unpack_status_matches_brute_force_on_arbitrary_bytes(parts):
    data = b"".join(parts)
    for offset, kind in brute_force.find_signatures(data):
        assert (
            unpack(kind, Cursor(iter_chunks(data, offset)))[0]
            == brute_force.unpack(data, offset, kind)[0]
        )
