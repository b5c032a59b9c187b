"""Long licenses, identified only by the digests of their canonical text.

A license with an appendix has three entries: the full text, the text without the appendix (which
projects often remove or fill in), and the text without either the appendix or the end-of-terms
line. Use `licenses.compute_license_digest` to generate entries from a published license text.
"""

from __future__ import annotations

from typing import NamedTuple


class KnownDigest(NamedTuple):
    """The SHA-256 digest, leading bytes and byte length of a license's canonical text."""

    license: str
    digest: bytes
    opening: bytes
    length: int


# Columns: SPDX identifier, leading bytes, length in bytes, SHA-256 digest.
_DIGEST_TABLE = """
Apache-2.0 apacheli 8275 465c0b1710f277ed651a3b35aacd3e49cb686e679f396dd77faef754769697c8
Apache-2.0 apacheli 7430 108472c690cd6c30d0f89b9d8902ac6eae5a43c1cf01710dc5389b04dada733a
Apache-2.0 apacheli 7407 0828cb31b87462656bc37a62b079fb7d5dd4b21049f02202c528bc5ac5c882b6
Artistic-1.0-Perl theartis 4832 e1fa9a11cce5cc6214496f02833af373a6b77897fa3287b804c2488f505d058c
CC0-1.0 creative 5606 b721575ca5fb1bf68a95a5bfbee82f7452e409712204268fb6af0fa054b2d22a
GFDL-1.2 gnufreed 16252 addb910c36e51ff5cf47135e4af33f21e95f6538f8d458c6b53548c348146663
GFDL-1.3 gnufreed 18267 1c69351d70f093fb02eadb6f1093f8d31d33bca853fac3a726baccb111c2fc47
GPL-1.0 gnugener 9677 415e1cbe182c8e01d8eef529a7989e725e12684f9996e71989919c2c294624d8
GPL-1.0 gnugener 7755 a55397f8727ae7acc389584246534d95bed1ac7c8d39baeafa4eccdb4c20637b
GPL-1.0 gnugener 7732 04f488441b2c0a35f6545e2574f88e423ab9275e759fbfebe002fa4f0a55cf49
GPL-2.0 gnugener 14118 8e82fba5a143a26bc28aa8637f3d6d50d4e1a5f2148954b0cd670a0b2e1632ae
GPL-2.0 gnugener 11957 f7eff6292492707fab3a3277d4686cf29741010e825652bc6290276be5f88017
GPL-2.0 gnugener 11934 fb96b86006f6d79efd8f38a911265e2de1ea25b1493cb02fdd9439f51f3c58ce
GPL-3.0 gnugener 27678 b689a527ff3330ae8fefb6c4db95a9e7c8268acb7d9938fae86558fb2dfd560e
GPL-3.0 gnugener 25685 7fcd902aa0da0d6989674f01ac9882fb3e8c4fe407ed1a8282b525465b261903
GPL-3.0 gnugener 25662 f180150656555c7298c0b4d6353e372231e2ef93255a9ee8c45bc0b42e64d93a
LGPL-2.0 gnulibra 19895 9c605ac1baafe7fecfa5992647a430501a3e1d758205af8d28443f7b487d6cd4
LGPL-2.0 gnulibra 18379 8e47f47c0d29da672548a42b493f9daa7feda94b5e786242cf6886d175bd5674
LGPL-2.0 gnulibra 18356 feb3c60773e0226adb30cc608bf465e4ac145a5a100bccf45efde6aedd90ea48
LGPL-2.1 gnulesse 20780 c3eb20dce867ac44c490f1c9e22a60be1d3e3d7a14e446559b536ed01e99edce
LGPL-2.1 gnulesse 19266 0ee3efb78dfadae0e3b326d8c0d94336441c1fe32fbd6fbdbc4e4e87750bb6d9
LGPL-2.1 gnulesse 19243 0ec5ba3eab68c067edf446da812751954f31ff047b880d2916dc422818f47123
LGPL-3.0 gnulesse 5854 a998df015deafedebb3ccb9677c0a7656a455b5b9aac95fb4356cdc13ef54d98
MPL-1.1 mozillap 18652 6a73418c469b880b609f6c16f1c936e49c495fe907a7e1c4f270c4a290179d6d
MPL-2.0 mozillap 11897 86def89f6c27e0d338c450dcb879a9cb010f8115eadfcaf3b374f338af6f9723
"""

LONG_LICENSES = tuple(
    KnownDigest(spdx_id, bytes.fromhex(digest), prefix.encode(), int(length))
    for spdx_id, prefix, length, digest in map(
        str.split, _DIGEST_TABLE.strip().splitlines()
    )
)
