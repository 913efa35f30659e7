"""Small tables that hold the awkward cases: nulls, copies, ties, limits and edges. All are made up for the tests."""

from __future__ import annotations

import random
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from sectorsift.operators.reports import SCHEDULE_LOG
from sectorsift.sources.tables import SCHEMAS
from tests.builders import (
    GZIP_HEADER,
    MESSAGE,
    make_archived_finding,
    at,
    split_into_reads,
    make_gzip,
    make_mailbox,
    md5,
    make_nested_container,
    make_zip,
)

ARROW_TYPES = {
    "string": pa.string(),
    "bigint": pa.int64(),
    "int": pa.int32(),
    "binary": pa.binary(),
    "boolean": pa.bool_(),
    "timestamp": pa.timestamp("us", "UTC"),
}
BYTE_BUDGET = 3_510_000_000_000
NESTED_GZIP_PAYLOAD = (
    bytes(16) + make_gzip(MESSAGE) + b" Eve@MX.Watched.Test " + bytes(256)
)
TARGET_CONTENT = b"plans for the Secret Garden, gr\xc3\xb6\xc3\x9fe aaaa " * 9

FILE_CONTENTS = {
    "plain.txt": "é ann@example.com.".encode()
    + b"\0\xff"
    + b"B.c+d@sub.example.org a@b @example.com x@y.z",
    "k=v/a b%20[1]{x,y}\\n\té.GZ": make_gzip(MESSAGE) * 2,
    ".hidden/_under": bytes(512) + make_zip(NESTED_GZIP_PAYLOAD, extra=b"1234"),
    "line\nbreak.zip": make_gzip(MESSAGE, level=0),
    "long-run": b"x" * 5000
    + b"@example.com"
    + b"y" * 3000
    + b" a@"
    + b"b." * 200
    + b"org",
    "glued": b"a@b.cc" * 40 + b" !@b.cc@d.ee1x@f.gg_h@i.jj@@k.ll " + b"q@r.st-" * 30,
    "failures.docx": make_zip(MESSAGE, flags=1)
    + make_zip(MESSAGE, method=12)
    + GZIP_HEADER
    + b"\xff" * 8,
    "reserved.tgz": make_gzip(MESSAGE, flags=0x40) + b"\x1f\x8b\x08",
    "cut.jar": make_zip(
        make_gzip(make_mailbox(20) + make_gzip(MESSAGE) + make_mailbox(20, 1))[:-60]
        + bytes(300)
    )[:-20],
    "empties": make_gzip(b"")
    + make_zip(MESSAGE, method=0)
    + make_zip(b"")
    + b"PK\x03\x04",
    "fields": make_gzip(
        TARGET_CONTENT, flags=0x1E, fields=b"\x03\0abcname\0comment\0\x12\x34"
    ),
    "deep/8": make_nested_container(b"deep@example.org\n", 8),
    "deep/9": make_nested_container(b"deep@example.org\n", 9),
    "deep/35": make_nested_container(b"deep@example.org\n", 35),
    "wide": "Жa@b.cc ".encode("utf-16-le")
    + b"\x01"
    + make_gzip(b"\0" + "x Zed@Wide.Test".encode("utf-16-le") * 3),
    "empty": b"",
    "lost": None,
}


def write_tables(output_dir: Path, rows_by_table: dict[str, list[tuple]]) -> str:
    """Write every table as Parquet. Tables missing from `rows_by_table` are written empty."""
    for name, ddl in SCHEMAS.items():
        schema = pa.schema(
            [
                (column, ARROW_TYPES[dtype])
                for column, dtype in map(str.split, ddl.split(","))
            ]
        )
        rows = [
            dict(zip(schema.names, row, strict=True))
            for row in rows_by_table.get(name, [])
        ]
        random.Random(0).shuffle(rows)
        pq.write_table(
            pa.Table.from_pylist(rows, schema), output_dir / f"{name}.parquet"
        )
    return str(output_dir)


def build_rows_by_table() -> dict[str, list[tuple]]:
    return {
        "evidence_files": [
            (path, None, content) for path, content in FILE_CONTENTS.items()
        ],
        "file_changes": [
            (5, "plain.txt", "put", at(1), b"old@example.com"),
            *[(2, "plain.txt", "put", at(2), b"new@example.com")] * 2,
            (3, "glued", "put", at(1), b"tie@example.com"),
            (4, "glued", "delete", at(1), b"ignored@example.com"),
            (6, "deep/8", "put", at(1), None),
            (7, "never-there", "delete", at(1), None),
            (8, "brand/new", "put", at(1), make_gzip(MESSAGE)),
        ],
        "byte_requests": _build_byte_requests(),
        "image_ranges": _build_image_ranges(),
        "store_listing": _build_store_listing(),
        "archived_findings": _build_archived_findings(),
        "run_logs": _build_run_logs(),
        "disk_images": [
            ("/tiny", 1, "usb", 10**6, None),
            ("/a\tb\\c", None, None, None, None),
            ("/failed", 2, None, 5, None),
            ("/unread", 2, None, 100, None),
            *((f"/old/{n}", n % 4 or None, None, None, None) for n in range(30)),
            ("/old/rescanned", 1, None, None, None),
        ],
        "known_hashes": [
            (f" {md5(MESSAGE).upper()} ", "ignore", "stock"),
            (md5(MESSAGE), "alert", None),
            *(
                (md5(TARGET_CONTENT), "alert", name)
                for name in ("é", "b", "a", "b", None)
            ),
            (md5(NESTED_GZIP_PAYLOAD), "Ignore", "wrong case"),
            ("a" * 32, "ignore", "stock"),
            ("b" * 32, "alert", "wanted"),
            ("b" * 32, "ignore", "stock"),
            ("corrupt", "ignore", "no hash"),
            (None, "ignore", None),
            ("c" * 32, None, None),
        ],
        "watch_terms": [
            *(
                (n, "address", term)
                for n, term in enumerate([" BOB@example.org ", "bob@example.org", None])
            ),
            (3, "address", "c0@x.test"),
            (4, "address", "c6@x.test"),
            *(
                (10 + n, "domain", term)
                for n, term in enumerate(
                    ["watched.test", "atched.test", "org", " ", "y.test"]
                )
            ),
            *(
                (20 + n, "keyword", term)
                for n, term in enumerate(
                    [" SECRET garden", "größe", "GRÖßE", "aaa", "aaa"]
                )
            ),
            (25, "keyword", ""),
        ],
        "hit_reviews": [
            (1, "a@b.test", None, None, at(-4000), True),
            (2, "", b"", b"\xff", at(-4000), None),
            (3, "icon@2x.png", b"/", None, at(0), False),
        ],
        "documents": [
            (1, "é ann@example.com 😀 Bob@Example.org"),
            (2, None),
            (3, ""),
            (4, "a@b.cc@d.ee@f.gg"),
        ],
        "pages": [
            (1, '<a href="mailto:ann@example.com">ann&#64;example.com</a>'),
            (2, None),
        ],
    }


def _build_byte_requests() -> list[tuple]:
    locations = [
        "0",
        "512-ZIP-16-GZIP-4",
        "512-ZIP-16",
        "0512-ZIP-9999",
        "512-GZIP-0",
        "512-ZIP-17-GZIP-0-ZIP-1",
    ]
    locations += [
        "9" * 18,
        "9" * 18 + "-ZIP-0",
        "9" * 19,
        "512-zip-0",
        "0\n",
        "",
        None,
        "0-ZIP-" * 3000 + "0",
    ]
    requests = [(".hidden/_under", location, 12) for location in locations]
    requests += [("plain.txt", "3", n_bytes) for n_bytes in (None, -1, 0, 2**31 - 1)]
    requests += [(path, "0", 1) for path in ("lost", "empty", "nowhere")] + [
        ("nowhere", "x", 1)
    ]
    requests += [
        ("deep/35", "0-GZIP-" * 35 + "0", 16),
        ("cut.jar", "0-ZIP-0-GZIP-1", 5000),
        ("empties", "0-GZIP-0", 4),
    ]
    return [(n, *request) for n, request in enumerate(requests)]


def _build_image_ranges() -> list[tuple]:
    image_bytes = (
        b"\0".join(content for content in FILE_CONTENTS.values() if content)
        + TARGET_CONTENT
    )
    contiguous_reads = split_into_reads(
        "/a\tb\\c", image_bytes, [700, 64, 1500], start=2**33 - 9000
    )
    reads = [read for n, read in enumerate(contiguous_reads) if n % 5 != 3]
    reads += split_into_reads(
        "/tiny",
        b" carol@example.com "
        + make_zip(NESTED_GZIP_PAYLOAD)
        + make_gzip(TARGET_CONTENT),
        [1, 1, 2, 1, 3],
    )
    reads += split_into_reads("/whole", image_bytes, [512], start=(8 << 20) - 4096)
    reads += reads[::4]
    return reads + [
        ("/retried", 0, 16, b" bob@example.org", None, at(1)),
        ("/retried", 0, 16, b" Bob@Example.org", "late but whole", at(2)),
        *[("/retried", 0, 16, b"anew@example.org", None, at(3))] * 200,
        ("/retried", 0, 16, None, "timeout", at(4)),
        ("/retried", 16, 4, b"an", None, at(1)),
        *[("/retried", 16, 4, None, None, at(200))] * 100,
        ("/retried", 20, 4, b"too long", None, at(1)),
        ("/retried", 30, 2, b"\0\0", None, at(0.99999)),
        ("/failed", 10, 10, None, "first", at(1)),
        ("/failed", 10, 10, b"", "bad\tsector", at(2)),
    ]


def _build_store_listing() -> list[tuple]:
    previous_files = [
        ("/gone", 1, None, None),
        ("/b/same", 0, 5, None),
        ("/b/c/timed", 7, 0, None),
        ("/grown", 1, None, at(0)),
    ]
    current_files = [
        ("/Big", BYTE_BUDGET - 7, 2**30, at(0)),
        ("/b/c/timed", 7, 2**20 - 1, at(0)),
        ("/b/same", 0, 6, None),
        ("/grown", 2**21, 2**20, at(0)),
        ("/old/0", 0, None, None),
        ("/old/1", 2**27 + 1, None, at(0)),
        ("/old/2", 5, 2**63 - 1, at(50)),
        ("/old/rescanned", 5, -1, None),
        ("/\uffff/.x", 3, None, None),
        ("/😀/_y", 5000 * 2**20, 2**20, None),
    ]
    listings = [[("/ancient", 9, None, None)], previous_files * 2, current_files * 2]
    return [
        (*file, at(hours)) for hours, files in enumerate(listings) for file in files
    ]


def _build_archived_findings() -> list[tuple]:
    rows = []
    for n in range(30):
        path = f"/old/{n}"
        rows += [
            make_archived_finding(path, 0, "NoReply@Vendor.test"),
            make_archived_finding(path, 9000, f"team{n // 11}@watchad.test"),
        ]
        rows += [
            make_archived_finding(path, 65500, f"c{n}@x.test"),
            make_archived_finding(path, 65756, f"c{n + 1}@x.test", hours=-n),
        ]
        rows += [
            make_archived_finding(path, 66013, f"d{n}@x.test"),
            make_archived_finding(path, 10**6, f"d{n + 1}@x.test"),
        ]
        rows += [
            make_archived_finding(
                path,
                2 * 10**6 + n,
                "abcd"[n % 7 % 4] * 32,
                ("zip", "gzip")[n % 2],
                size=n,
            )
        ]
    for backup_id, n_extra in enumerate([0, 0, 0, 1, 6, 7]):
        address_book = [f"book{n}@z.test" for n in range(6)] + [
            f"own{backup_id}.{n}@z.test" for n in range(n_extra)
        ]
        rows += [
            make_archived_finding(f"/backup/{backup_id}", 1000 * n, address)
            for n, address in enumerate(address_book)
        ]
    offsets = [(4 << 20) - 9000 + 4096 * n for n in range(6)] + [
        (4 << 20) + 15577 + n for n in range(4)
    ]
    rows += [
        make_archived_finding("/old/3", offset, f"Region{offset % 3}@z.test")
        for offset in offsets
    ]
    fragments = [
        "joann@a.test",
        "ann@a.test",
        "n@a.test",
        "xxann@a.test",
        "joann@a.te",
        "oann@a.tes",
        "@a.test",
        None,
    ]
    rows += [
        make_archived_finding("/old/4", 500_000 + 1000 * n, fragment)
        for n, fragment in enumerate(fragments)
    ]
    for run_id, hours in ((9, 1), (3, 5), (7, 5)):
        run_findings = [
            (512, "a" * 32, "zip", ""),
            (16, "e" * 32 if run_id == 7 else None, "gzip", "512-ZIP"),
            (4, f"Run{run_id}@z.test", "email", "512-ZIP-16-GZIP"),
            (4, "orphan@z.test", "email", "512-ZIP-99-ZIP"),
            (4, "kept@z.test", "email", "1512-ZIP"),
            (5, "kept@z.test", "email", "512-GZIP"),
            (run_id, "corrupt", "gzip", ""),
            (40, "f" * 32 + "\n", "gzip", ""),
            (50, None, "error", ""),
        ]
        rows += [
            make_archived_finding("/old/rescanned", *row, run_id, hours)
            for row in run_findings[run_id == 9 :]
        ]
    return (
        rows
        + rows[::3]
        + [make_archived_finding("/old/broken", 0, "bad sector", "error")]
    )


def _build_run_logs() -> list[tuple]:
    worker_lines = ["/a\t4\temail\tann@example.com"] * 2 + [
        "/a\t004\temail\tann@example.com"
    ]
    worker_lines += [
        "/a\\\\t\\tb\\n\\x\\\t512-ZIP-016-GZIP-4\terror\tbad\\\\\\tsector",
        f"/a\t0\tzip\t{'a' * 32}",
    ]
    worker_lines += [
        "/a\t1\tgzip\ttoo_large",
        "/a\t" + "1-ZIP-" * 5000 + "1\tzip\tcorrupt",
        None,
        "",
    ]
    worker_lines += [
        "/a\t4\temail\tann@example.com\n",
        "/a\t4\temail",
        "/a\t4\temail\ta@b.cc\tmore",
        "\t4\terror\tx",
    ]
    worker_lines += [
        "/a\t4-ZIP\terror\tx",
        "/a\t4\tEmail\ta@b.cc",
        f"/a\t0\tzip\t{'A' * 32}",
        "Done.",
    ]
    schedule_lines = [
        "adding 5 bytes at path /a",
        "adding 007 bytes at path \n",
        f"adding {'1' * 16} bytes at path /b",
        None,
    ]
    schedule_lines += ["adding 1 bytes at path ", " adding 1 bytes at path /c"]
    schedule_logs = {
        1: [
            *schedule_lines,
            "total bytes processed: 1",
            "total bytes processed: 12",
            "Done.",
        ],
        2: [*schedule_lines, "total bytes processed: 13", "Done."],
        3: [*schedule_lines, "total bytes processed: 12", "Done.\n"],
        4: ["total bytes processed: 0\n", "Done."],
        5: [None],
    }
    rows = [
        (run_id, "worker-1", n + 1, line)
        for run_id in (1, 6)
        for n, line in enumerate(worker_lines)
    ]
    rows += [
        (run_id, SCHEDULE_LOG, n + 1, line)
        for run_id, lines in schedule_logs.items()
        for n, line in enumerate(lines)
    ]
    return rows + rows[::2]
