"""Mail traffic against a search of whole stretches. The planted messages are made up for the test."""

from __future__ import annotations

import re
from collections import defaultdict

from sectorsift.functions.descent import DEFAULT_RULES, search_layers
from sectorsift.operators.mail import aggregate_mail_traffic
from sectorsift.operators.tiles import Tiling
from sectorsift.plans import images
from tests import brute_force
from tests.builders import split_into_reads, make_gzip
from tests.helpers import assert_same_rows, make_df, table_rows


def pairs_in(data: bytes):
    for header in re.finditer(
        rb"from:[^\r\n]{0,998}\r?\n(([a-z-]{1,76}:|[ \t])[^\r\n]{0,998}\r?\n)*",
        data.lower(),
    ):
        from_field, *fields = re.sub(rb"\n[ \t]", b" ", header.group()).split(b"\n")
        recipient_fields = b" ".join(
            field for field in fields if re.match(b"(to|cc|bcc):", field)
        )
        for _, sender in brute_force.addresses(from_field)[:1]:
            yield from {
                (sender, recipient)
                for _, recipient in brute_force.addresses(recipient_fields)
                if recipient != sender
            }


def compute_expected_traffic(reads) -> list[tuple]:
    paths_by_pair = defaultdict(list)
    for path, _, data in brute_force.merge_contiguous_ranges(reads):
        for _, *pair in search_layers(data, DEFAULT_RULES, pairs_in):
            paths_by_pair[tuple(pair)].append(path)
    assert paths_by_pair
    return [
        (*pair, len(paths), len(set(paths)), len(paths_by_pair.get(pair[::-1], ())))
        for pair, paths in paths_by_pair.items()
    ]


def test_mail_traffic_on_sample_tables(spark, sample_tables):
    assert_same_rows(
        images.mail_traffic(spark, sample_tables),
        compute_expected_traffic(table_rows(sample_tables, "image_ranges")),
    )


def test_headers_spanning_tiles_are_fully_parsed_exactly_once(spark):
    reply = b"xFROM: Bob <bob@b.org>\r\nTo: ann@a.org,\r\n\tBOB@b.org\r\nReply-To: eve@e.org\r\n\r\n"
    header_lines = b"".join(
        b"Cc: c%d@c.org\nResent-From: eve@e.org\n" % index for index in range(300)
    )
    image = (
        reply * 90
        + b"From: ann@a.org\nTo: bob@b.org\n"
        + header_lines
        + b"\nFrom: nobody\n"
        + header_lines
        + make_gzip(reply * 2)
    )
    reads = split_into_reads("image", image + reply[:-2], [777])
    assert_same_rows(
        aggregate_mail_traffic(
            make_df(spark, "image_ranges", reads), Tiling(1500, 1100, 1100)
        ),
        compute_expected_traffic(reads),
    )
