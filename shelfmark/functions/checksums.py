"""Checksum expressions for file contents. All algorithms except CRC32C and CRC64NVME run in the JVM."""

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType

from shelfmark.functions.columns import let
from shelfmark.functions.crc import PARAMETERS as _CRC_PARAMETERS
from shelfmark.functions.crc import crc_digests

CHUNK_BYTES = 5 * 2**20
TOKEN_PREFIX = "SHA-256="

_HEX_DIGESTS = {
    "SHA-256": lambda content: F.sha2(content, 256),
    "SHA-1": F.sha1,
    "MD5": F.md5,
    "CRC32": lambda content: F.lpad(F.hex(F.crc32(content)), 8, "0"),
}
ALGORITHMS = [*_HEX_DIGESTS, *_CRC_PARAMETERS]


@F.arrow_udf(BinaryType())
def _compute_crcs(
    algorithms: pa.Array, contents: pa.Array, twice: pa.Array
) -> pa.Array:
    result = [None] * len(contents)
    for algorithm in _CRC_PARAMETERS:
        indices = pc.indices_nonzero(
            pc.and_(pc.equal(algorithms, algorithm), contents.is_valid())
        )
        crcs = crc_digests(algorithm, contents.take(indices).to_pylist())
        rehash_flags = twice.take(indices).to_pylist()
        rehashed_crcs = crc_digests(algorithm, crcs) if any(rehash_flags) else crcs
        for index, should_rehash, crc, rehashed_crc in zip(
            indices.to_pylist(), rehash_flags, crcs, rehashed_crcs
        ):
            result[index] = rehashed_crc if should_rehash else crc
    return pa.array(result, pa.binary())


def digest(content: Column, algorithm: str) -> Column:
    """Return the binary digest using one of ``ALGORITHMS``. CRCs are big-endian."""
    if algorithm not in ALGORITHMS:
        raise ValueError(
            f"Unknown checksum algorithm {algorithm!r}; choose from {ALGORITHMS}."
        )
    if algorithm in _HEX_DIGESTS:
        return F.unhex(_HEX_DIGESTS[algorithm](content))
    return _compute_crcs(F.lit(algorithm), content, F.lit(False))


def checksum(content: Column, algorithm: Column, is_multipart: Column) -> Column:
    """Return the base64 checksum using each row's algorithm, or null if the algorithm is unknown.

    A multipart checksum is the digest of the digest. Content is only sent to the Python UDF for rows that need it.
    """
    jvm_digests = (
        F.when(
            algorithm == name,
            digest(
                F.when(is_multipart, digest(content, name)).otherwise(content), name
            ),
        )
        for name in _HEX_DIGESTS
    )
    udf_digest = _compute_crcs(
        algorithm, F.when(algorithm.isin(*_CRC_PARAMETERS), content), is_multipart
    )
    return F.base64(F.coalesce(*jvm_digests, udf_digest))


def chunk_hashes(content: Column, chunk_bytes: int = CHUNK_BYTES) -> Column:
    """Return the hex SHA-256 of each consecutive chunk. Empty content is treated as one empty chunk."""
    if chunk_bytes < 1:
        raise ValueError("A chunk must hold at least one byte.")
    chunk_size = F.lit(chunk_bytes)

    def hash_chunks(data: Column) -> Column:
        starts = F.sequence(F.lit(1), F.greatest(F.length(data), F.lit(1)), chunk_size)
        return F.transform(
            starts, lambda start: F.sha2(F.substring(data, start, chunk_size), 256)
        )

    # Each read of a binary column copies it. Bind the content to a variable so it is copied once, not once per chunk.
    return let(content, hash_chunks)


def token_from_chunk_hashes(hashes: Column) -> Column:
    """Compute a file's checksum token from its ``chunk_hashes``."""
    combined_hash = F.sha2(F.unhex(F.array_join(hashes, "")), 256)
    return F.base64(
        F.unhex(F.when(F.size(hashes) == 1, hashes[0]).otherwise(combined_hash))
    )


def token(content: Column, chunk_bytes: int = CHUNK_BYTES) -> Column:
    """Compute the checksum token that identifies content in transfers.

    The token is the base64 SHA-256 of the content, or of the concatenated chunk digests if there are multiple chunks.
    """
    single_chunk_token = F.base64(digest(content, "SHA-256"))
    return F.when(
        F.length(content) > chunk_bytes,
        token_from_chunk_hashes(chunk_hashes(content, chunk_bytes)),
    ).otherwise(single_chunk_token)


def format_digest_header(content_token: Column) -> Column:
    """Format a checksum token as the digest header sent with an upload."""
    return F.concat(F.lit(TOKEN_PREFIX), content_token)


def extract_header_token(header: Column) -> Column:
    """Extract the checksum token from a platform digest header."""
    return F.substring(F.substring_index(header, TOKEN_PREFIX, -1), 1, 44)
