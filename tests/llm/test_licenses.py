import textwrap
from pathlib import Path
from random import Random

import pytest

from deskmill.llm.license_digests import LONG_LICENSES
from deskmill.llm.license_texts import ALL_RIGHTS_RESERVED, LICENSE_TEXTS, known_texts
from deskmill.llm.licenses import (
    builtin_licenses,
    canonical_lines,
    compute_license_digest,
    read_license_files,
    scan_licenses,
)
from deskmill.runtime import create_local_df
from tests.llm.corpora import make_documents_df, make_edge_case_rows, generate_text

# Location of the standard license texts on Debian-based systems.
SYSTEM_LICENSES_DIR = Path("/usr/share/common-licenses")


def run_license_scan(spark, rows, licenses_df=None):
    actual = scan_licenses(
        make_documents_df(spark, rows), licenses_df or builtin_licenses(spark)
    ).collect()
    assert len(actual) == len(set(rows))
    return {row.doc_id: row for row in actual}


def test_canonical_forms_are_unique_across_licenses():
    id_by_canonical_text = {}
    for license_id, text in known_texts():
        assert (
            id_by_canonical_text.setdefault(b"".join(canonical_lines(text)), license_id)
            == license_id
        )


def test_matching_ignores_formatting_but_not_wording(spark):
    mit = LICENSE_TEXTS["MIT"]
    bsd = LICENSE_TEXTS["BSD-3-Clause"]
    respelled = (
        mit.replace("sublicense", "sub-licence")
        .replace('"', "”")
        .replace(" and ", " & ")
    )
    comment = textwrap.indent(textwrap.fill(respelled, 31), " * ")
    older_bsd = bsd.replace("\n1.", "\n*").replace("HOLDER OR", "OWNER OR")
    # The copyright holders are fictitious.
    rows = [
        (1, mit),
        (2, f"Copyright (c) 2019 Nobody Ltd\r\n\r\n{comment}"),
        (3, f"© Someone\nAll rights reserved.\n{older_bsd}"),
        (4, mit.replace("without restriction", "with restriction")),
        (5, mit.rstrip() + " Use it only for good."),
        (6, LICENSE_TEXTS["BSD-2-Clause"].upper()),
    ]
    actual = run_license_scan(spark, rows)
    expected = [["MIT"], ["MIT"], ["BSD-3-Clause"], [], [], ["BSD-2-Clause"]]
    assert [actual[n].licenses for n, _ in rows] == expected
    assert [actual[n].is_license_text for n, _ in rows] == list(map(bool, expected))
    assert actual[1].canonical_sha256 == actual[2].canonical_sha256


def test_detects_embedded_headers_and_notices(spark):
    rng = Random(1)
    header = textwrap.indent(LICENSE_TEXTS["MPL-2.0"].strip(), "# ")
    rows = [
        (
            1,
            f"{header}\nprint(1)\n\nLicensed under CC BY-NC 4.0.\nAll rights reserved.",
        ),
        (2, f"{generate_text(rng, 50_000)}\nReleased under the MIT Licence"),
        (3, "It was never released under the MIT License."),
        (4, "This work is licensed under the GNU General Public License, version 3."),
    ]
    actual = run_license_scan(spark, rows + make_edge_case_rows(rng))
    assert list(map(tuple, actual[1].matches)) == [
        (0, 1, "MPL-2.0"),
        (4, 4, "CC-BY-NC-4.0"),
        (5, 5, ALL_RIGHTS_RESERVED),
    ]
    assert (actual[2].licenses, actual[2].is_license_text) == (["MIT"], False)
    assert actual[4].licenses == ["GPL-3.0"]
    assert {n for n, row in actual.items() if row.licenses} == {1, 2, 4}


@pytest.mark.skipif(
    not SYSTEM_LICENSES_DIR.is_dir(), reason="this system has no licence texts"
)
def test_matches_long_licenses_by_digest(spark):
    filenames = {"Apache-2.0": "Apache-2.0", "GPL-3.0": "GPL-3", "LGPL-2.1": "LGPL-2.1"}
    texts = {
        license_id: (SYSTEM_LICENSES_DIR / name).read_text()
        for license_id, name in filenames.items()
    }
    assert {compute_license_digest(*item) for item in texts.items()} < set(
        LONG_LICENSES
    )
    assert len({entry.digest for entry in LONG_LICENSES}) == len(LONG_LICENSES)

    apache, gpl, lgpl = texts.values()
    rows = [
        (1, apache.replace("http:", "https:").replace("License", "Licence")),
        (2, apache.partition("APPENDIX")[0]),
        (3, textwrap.indent(gpl.replace("<program>", "teapot"), "# ")),
        (
            4,
            f"Bundled parts:\n{lgpl.partition('How to Apply')[0]}\n{LICENSE_TEXTS['MIT']}",
        ),
        (5, apache.partition("APPENDIX")[0].replace("irrevocable", "revocable")),
        (6, gpl),
    ]
    actual = run_license_scan(spark, rows)
    gpl_with_header = ["GPL-3.0", "GPL-3.0-or-later"]
    expected = [
        ["Apache-2.0"],
        ["Apache-2.0"],
        gpl_with_header,
        ["LGPL-2.1", "MIT"],
        [],
        ["GPL-3.0"],
    ]
    assert [actual[n].licenses for n, _ in rows] == expected
    assert [n for n, _ in rows if actual[n].is_license_text] == [1, 2, 6]


def test_reads_custom_licenses_from_files(spark, tmp_path):
    # A fictitious license.
    (tmp_path / "Tea-1.0.txt").write_text("Use this as you like,\nif you bring tea.\n")
    licenses_df = read_license_files(spark, str(tmp_path))
    actual = run_license_scan(
        spark, [(1, "USE THIS AS YOU LIKE IF YOU BRING TEA")], licenses_df
    )
    assert actual[1].licenses == ["Tea-1.0"]


def test_empty_corpus_and_invalid_reference_licenses(spark):
    assert run_license_scan(spark, []) == {}
    invalid_licenses = [("Void", None), ("Dots", "..."), (None, "x")]
    licenses_df = create_local_df(
        spark, invalid_licenses, "license string, text string"
    )
    assert [
        row.licenses
        for row in run_license_scan(spark, [(1, ""), (2, "x")], licenses_df).values()
    ] == [[], []]
