"""A small example test for each plan that is otherwise checked against reference SQL. Expected rows are handwritten.

All addresses, hashes and log lines are synthetic.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from sectorsift.plans import archive, evidence, images, listings, logs, networks
from tests.builders import make_archived_finding, at, md5
from tests.helpers import assert_same_rows
from tests.odd_tables import write_tables
from tests.test_plans import PLANS_WITH_SQL

MIB, BUDGET = 1 << 20, 3_510_000_000_000
HASH_A = "a" * 32
HASH_B = "b" * 32
HASH_C = "c" * 32


def make_listing_row(path, length, block_size=None, modified=None, hours=9) -> tuple:
    return path, length, block_size, modified and at(modified), at(hours)


def make_catalog_rows(**case_ids) -> list[tuple]:
    return [
        (f"/{name}", case_id, None, None, None) for name, case_id in case_ids.items()
    ]


def make_email_findings(path, *addresses, step=1000) -> list[tuple]:
    return [
        make_archived_finding(path, step * index, address)
        for index, address in enumerate(addresses)
    ]


NEAR_BUDGET_TABLES = {
    "store_listing": [
        make_listing_row("/b", 5),
        make_listing_row("/Z", BUDGET),
        make_listing_row("/c", 0),
        make_listing_row("/a", 7, hours=1),
    ]
}
IMAGE_READ_TABLES = {
    "image_ranges": [
        *[("i", 10, 2, b"v1", None, at(1))] * 2,
        ("i", 10, 2, b"v2", "harmless", at(2)),
        ("i", 10, 2, None, "timeout", at(3)),
        ("i", 12, 4, None, "timeout", at(1)),
        ("i", 12, 4, b"cut", None, at(2)),
        ("i", 20, 2, b"v3", None, at(1)),
    ],
    "disk_images": [("i", None, None, 30, None)],
}
OLD_RUN_FINDINGS = [
    make_archived_finding("/a", 1, "x@a.org", run_id=9),
    make_archived_finding("/a", 2, "y@a.org", run_id=9),
]
NEW_RUN_FINDINGS = [
    make_archived_finding("/a", 2, "Y@a.org", run_id=3, hours=1),
    make_archived_finding("/a", 5, None, "error", run_id=3, hours=1),
]
RESCAN_TABLES = {"archived_findings": OLD_RUN_FINDINGS + NEW_RUN_FINDINGS * 2}
NESTED_FINDINGS = [
    make_archived_finding("/a", 512, HASH_A, "zip", size=70),
    make_archived_finding("/a", 4, "x@a.org", prefix="512-ZIP-16-GZIP"),
    make_archived_finding("/a", 8, "y@a.org", prefix="1512-ZIP"),
]
ADDRESS_BOOK = [f"{name}@b.org" for name in "abcdefgh"]
UNRELATED_FINDINGS = [
    row
    for index in range(10)
    for row in make_email_findings(f"/s{index}", f"s{index}@s.org")
]

EXAMPLES = {
    listings.file_ranges: (
        {
            "store_listing": [
                make_listing_row("/a.gz", MIB + 3, MIB),
                make_listing_row("/b", 129 * MIB, 512),
                make_listing_row("/empty", 0),
            ]
        },
        [
            ("/a.gz", 0, MIB, MIB + 3),
            ("/a.gz", MIB, 3, MIB + 3),
            ("/b", 0, 128 * MIB, 129 * MIB),
            ("/b", 128 * MIB, MIB, 129 * MIB),
        ],
    ),
    listings.total_bytes: (
        {
            "store_listing": [
                make_listing_row("/a/b/c", 5),
                make_listing_row("/a/.d", 0),
                make_listing_row("/A/e", 2),
                make_listing_row("/x/y", 9, hours=1),
            ]
            * 2
        },
        [("/", 3, 7), ("/a", 2, 5), ("/a/b", 1, 5), ("/A", 1, 2)],
    ),
    listings.limit_files: (
        NEAR_BUDGET_TABLES,
        [
            (1, 1, "/Z", BUDGET),
            (100, 1, "/Z", BUDGET),
            (100, 2, "/b", 5),
            (100, 3, "/c", 0),
        ],
    ),
    listings.limit_bytes: (
        NEAR_BUDGET_TABLES,
        [("/Z", BUDGET, BUDGET), ("/b", 5, BUDGET + 5)],
    ),
    listings.plan_scan_runs: (
        NEAR_BUDGET_TABLES,
        [("/Z", BUDGET, 0, 0), ("/b", 5, BUDGET, 1), ("/c", 0, BUDGET + 5, 1)],
    ),
    listings.listing_changes: (
        {
            "store_listing": [
                *(
                    make_listing_row(path, 1, hours=5)
                    for path in ("/same", "/gone", "/touched")
                ),
                *(
                    make_listing_row("/same", 1, MIB),
                    make_listing_row("/touched", 1, modified=6),
                ),
                *(make_listing_row("/new", 2), make_listing_row("/new", 2, hours=1)),
            ]
        },
        [
            ("/gone", "removed", 1, None),
            ("/touched", "modified", 1, 1),
            ("/new", "added", None, 2),
        ],
    ),
    listings.scan_backlog: (
        {
            "store_listing": [
                make_listing_row("/a", 1),
                make_listing_row("/b", 2, modified=4),
                make_listing_row("/c", 3),
                make_listing_row("/d", 4),
            ]
            + [make_listing_row("/empty", 0)],
            "archived_findings": OLD_RUN_FINDINGS
            + NEW_RUN_FINDINGS
            + make_email_findings("/b", "x@a.org")
            + make_email_findings("/c", "x@a.org"),
        },
        [
            ("/a", 1, "read_errors", at(1)),
            ("/b", 2, "modified", at(0)),
            ("/d", 4, "no_record", None),
        ],
    ),
    evidence.extract_emails: (
        {
            "evidence_files": [
                ("f", None, b"\xff\0Ann@ex.org, @ex.org a@b.cc@d.ee"),
                ("g", None, None),
            ]
        },
        [("f", 2, "Ann@ex.org"), ("f", 22, "a@b.cc")],
    ),
    evidence.extract_emails_text: (
        {"documents": [(1, "é a@b.cc"), (2, None)], "pages": [(1, "<p>a@b.cc</p>")]},
        [("documents", 1, 3, "a@b.cc"), ("pages", 1, 3, "a@b.cc")],
    ),
    images.ingest_ranges: (
        IMAGE_READ_TABLES,
        [
            ("i", 10, at(1), "superseded", 2, None),
            ("i", 10, at(2), "kept", 1, md5(b"v2")),
            ("i", 10, at(3), "no_content", 1, None),
            ("i", 12, at(1), "no_content", 1, None),
            ("i", 12, at(2), "wrong_length", 1, None),
            ("i", 20, at(1), "kept", 1, md5(b"v3")),
        ],
    ),
    images.scan_errors: (IMAGE_READ_TABLES, [("i", 12, 4, 2, at(2), "wrong length")]),
    images.conflicting_reads: (
        IMAGE_READ_TABLES,
        [("i", 10, 2, md5(b"v1"), md5(b"v2"))],
    ),
    images.image_gaps: (
        IMAGE_READ_TABLES,
        [("i", 0, 10, 0), ("i", 12, 8, 4), ("i", 22, 8, 0)],
    ),
    logs.load_reports: (
        {
            "run_logs": [
                *(
                    (1, "w", line_no, "a\\tb\t512-ZIP-4\temail\tx@a.org")
                    for line_no in (1, 1, 2)
                ),
                (1, "w", 3, "a\t7\tzip\tnot a hash"),
                (1, "driver", 1, "a\t7\tzip\tcorrupt"),
            ]
        },
        [(1, "a\tb", "512-ZIP", 4, "email", "x@a.org", 1, 2)],
    ),
    logs.audit_runs: (
        {
            "run_logs": [
                *(
                    (run_id, "driver", 1, "adding 5 bytes at path a")
                    for run_id in (1, 1, 2, 3)
                ),
                *(
                    (run_id, "driver", 2, f"total bytes processed: {4 + run_id}")
                    for run_id in (1, 2, 3)
                ),
                *((run_id, "driver", 3, "Done.") for run_id in (1, 2)),
                (4, "w", 1, "Done."),
            ]
        },
        [
            (1, 1, 5, 5, "ok"),
            (2, 1, 5, 6, "mismatch"),
            (3, 1, 5, 7, "unfinished"),
            (4, 0, 0, None, "no_driver_log"),
        ],
    ),
    archive.compact_archive: (RESCAN_TABLES, NEW_RUN_FINDINGS),
    archive.refilter_archive: (
        {
            "archived_findings": NESTED_FINDINGS,
            "known_hashes": [(f" {HASH_A.upper()} ", "ignore", None)],
        },
        NESTED_FINDINGS[2:],
    ),
    archive.build_stop_list: (
        {
            "archived_findings": [
                make_archived_finding(f"/{name}", offset, payload_hash, "zip")
                for offset, (payload_hash, names) in enumerate(
                    [(HASH_A, "abcd"), (HASH_B, "abc"), (HASH_C, "abd")]
                )
                for name in names
            ],
            "disk_images": make_catalog_rows(a=1, b=2, c=3, d=None),
            "known_hashes": [(HASH_B, "ignore", None), (HASH_B, "alert", None)],
        },
        [(HASH_A, 4, 3, "added"), (HASH_B, 3, 3, "alert")],
    ),
    archive.compare_scans: (
        RESCAN_TABLES,
        [
            ("/a", "", 1, "email", "removed", "x@a.org", None),
            ("/a", "", 2, "email", "changed", "y@a.org", "Y@a.org"),
            ("/a", "", 5, "error", "added", None, None),
        ],
    ),
    archive.provenance_path: (
        {"archived_findings": NESTED_FINDINGS},
        [
            ("/a", "512-ZIP-16-GZIP", 4, "email", 1, 512, "zip", True, HASH_A),
            ("/a", "512-ZIP-16-GZIP", 4, "email", 2, 16, "gzip", False, None),
            ("/a", "1512-ZIP", 8, "email", 1, 1512, "zip", False, None),
        ],
    ),
    archive.case_totals: (
        {
            "archived_findings": NESTED_FINDINGS
            + make_email_findings("/unknown", "x@a.org"),
            "disk_images": make_catalog_rows(a=7),
        },
        [
            ("class", 7, "zip", 1, 0, 1, 70),
            ("class", 7, "email", 2, 2, 1, 0),
            ("class", None, "email", 1, 0, 1, 0),
            ("case", 7, None, 3, 2, 1, 70),
            ("case", None, None, 1, 0, 1, 0),
            ("all", None, None, 4, 2, 2, 70),
        ],
    ),
    archive.address_regions: (
        {
            "archived_findings": make_email_findings(
                "/a", *ADDRESS_BOOK[:4], "A@b.org", step=4096
            )
            + make_email_findings("/b", *ADDRESS_BOOK, step=4097)
        },
        [("/a", 0, 16_384, 5, 4)],
    ),
    archive.address_fragments: (
        {
            "archived_findings": make_email_findings(
                "/a", "joann@a.org", "Ann@a.org", "n@a.org", "oann@a.or"
            )
            + make_email_findings("/b", "nn@a.org")
        },
        [("/a", "ann@a.org", "joann@a.org", 1), ("/a", "n@a.org", "joann@a.org", 2)],
    ),
    archive.image_owners: (
        {
            "archived_findings": make_email_findings(
                "/a", *["v@v.org"] * 3, "z@a.org", "Z@a.org", "y@a.org"
            )
            + [
                row
                for name in "bcd"
                for row in make_email_findings(f"/{name}", "v@v.org")
            ]
        },
        [("/a", "z@a.org", 2, 2 / 3)],
    ),
    archive.cross_case_artifacts: (
        {
            "archived_findings": [
                *NESTED_FINDINGS,
                make_archived_finding("/b", 0, HASH_A, "gzip", hours=-1),
                *make_email_findings("/c", "x@a.org"),
            ],
            "disk_images": make_catalog_rows(a=1, b=2, c=1),
        },
        [("payload", HASH_A, 2, 2, at(-1), 2)],
    ),
    archive.lookalike_domains: (
        {
            "archived_findings": make_email_findings(
                "/a",
                "x@bank.org",
                "x@banc.org",
                "y@Banc.org",
                "x@bnak.org",
                "x@tonic.org",
            ),
            "watch_terms": [(1, "domain", " Bank.org ")],
        },
        [(1, "banc.org", 1, 2, 1), (1, "bnak.org", 2, 1, 1)],
    ),
    networks.linked_images: (
        {
            "archived_findings": make_email_findings("/a", *ADDRESS_BOOK[:2])
            + make_email_findings("/b", *ADDRESS_BOOK[:3])
            + make_email_findings("/c", ADDRESS_BOOK[0])
        },
        [("/a", "/b", 2, 1 / 3 + 1 / 2)],
    ),
    networks.similar_images: (
        {
            "archived_findings": [
                *make_email_findings("/a", *ADDRESS_BOOK[:6]),
                *make_email_findings("/b", *ADDRESS_BOOK[2:]),
                *make_email_findings("/c", *ADDRESS_BOOK[:4]),
            ]
            + UNRELATED_FINDINGS
        },
        [("/a", "/b", 4, 0.5)],
    ),
    networks.address_neighbours: (
        {
            "archived_findings": make_email_findings(
                "/b", "x@a.org", "y@a.org", "X@a.org", "z@a.org", step=256
            )
            + NESTED_FINDINGS
        },
        [("x@a.org", "y@a.org", 2, 1), ("x@a.org", "z@a.org", 1, 1)],
    ),
}


def test_plans_return_expected_rows(spark, tmp_path_factory, subtests):
    assert EXAMPLES.keys() == PLANS_WITH_SQL.keys()
    table_dirs = {
        plan: write_tables(tmp_path_factory.mktemp("example"), rows_by_table)
        for plan, (rows_by_table, _) in EXAMPLES.items()
    }
    with ThreadPoolExecutor(6) as pool:
        futures = {
            plan: pool.submit(lambda plan=plan: plan(spark, table_dirs[plan]).toArrow())
            for plan in EXAMPLES
        }
    for plan, (_, expected) in EXAMPLES.items():
        with subtests.test(plan.__name__):
            assert_same_rows(futures[plan].result(), expected)
