"""Serialize parsed pages so that multiple passes can reuse a single parse.

A page's ``markup`` is its DOM tree without text. Combined with the block ``digests``, it forms a
compact outline that is sufficient for alignment, counting and weighting. Combined with ``texts``,
it restores the full page. No pass needs both.
"""

import json
import struct
import zlib
from collections.abc import Iterator
from functools import lru_cache
from hashlib import blake2b

from tracklake.llm.dom import Node

OUTLINE_SCHEMA = "shape binary, paths array<long>, content binary, markup binary, digests binary, texts binary"
OUTLINE_COLUMNS = ("markup", "digests")
# Safe as a delimiter: whitespace is collapsed in blocks and titles, so neither contains a newline.
LINE_END = "\n"
# Each block in ``digests`` stores its text hash or its offset in the title, then its length.
# A negated length indicates a title offset.
BLOCK_STRUCT_FORMAT = "<8si"
# Raw deflate avoids the overhead of a header and checksum on every value.
RAW_DEFLATE_WBITS = -zlib.MAX_WBITS


def digest(text: str) -> str:
    """Return the outline digest of a text. An existing digest is returned unchanged."""
    return text if text.startswith(LINE_END) else LINE_END + _hash(text, 8).hex()


@lru_cache(maxsize=4096)
def hash_label_path(above: int, label: tuple) -> int:
    """Hash a label with its parent's path hash, ``above``. Only same-path nodes can match."""
    return int.from_bytes(_hash(repr((above, label)), 8), signed=True)


def get_text_blocks(tree: Node) -> list[Node]:
    return [node for node in tree.walk() if node.text]


def store(tree: Node) -> dict:
    """Serialize a page to ``OUTLINE_SCHEMA``. Duplicate pages have the same ``content`` hash."""

    def serialize_markup(node: Node) -> list:
        payload = (
            node.linked
            if node.text
            else [serialize_markup(child) for child in node.children]
        )
        return [node.tag, node.names, payload]

    def pack_block(text: str) -> bytes:
        # Headlines are detected by matching the title, so title substrings must be recoverable.
        if (offset := tree.title.find(text)) >= 0:
            return struct.pack(BLOCK_STRUCT_FORMAT, offset.to_bytes(8), -len(text))
        return struct.pack(BLOCK_STRUCT_FORMAT, _hash(text, 8), len(text))

    blocks = [block.text for block in get_text_blocks(tree)]
    title = (tree.title + LINE_END).encode()
    texts = LINE_END.join(blocks)
    return {
        "shape": encode(tree.shape),
        "paths": sorted(set(_iter_path_hashes(tree.shape, 0))),
        "content": _hash(texts, 16),
        "markup": encode(serialize_markup(tree), RAW_DEFLATE_WBITS),
        "digests": title + b"".join(map(pack_block, blocks)),
        "texts": zlib.compress(title + texts.encode(), wbits=RAW_DEFLATE_WBITS),
    }


def encode(value: list | tuple, wbits: int = zlib.MAX_WBITS) -> bytes:
    return zlib.compress(json.dumps(value, separators=(",", ":")).encode(), wbits=wbits)


def load_tree(page: dict) -> Node:
    """Deserialize a page. Without ``texts``, blocks hold digests but keep their text lengths."""
    title, blocks = (
        _decode_texts(page["texts"])
        if "texts" in page
        else _decode_digests(page["digests"])
    )

    def build_node(tag: str, names: list[str], payload: list | int) -> Node:
        node = Node(tag, tuple(names))
        if isinstance(payload, int):
            (node.text, node.chars), node.linked = next(blocks), payload
        else:
            node.children = [build_node(*child) for child in payload]
            node.close()
        return node

    tree = build_node(*json.loads(zlib.decompress(page["markup"], RAW_DEFLATE_WBITS)))
    tree.title = title
    return tree


def load_shape(shape: bytes) -> Node:
    """Deserialize a shape into a text-free tree that aligns like the original page or wrapper."""

    def build_node(label: list, children: list) -> Node:
        node = Node(label[0], tuple(label[1]))
        node.runs = [[build_node(*child)] for child in children]
        node.shape = (node.label, tuple(child.shape for (child,) in node.runs))
        return node

    return build_node(*json.loads(zlib.decompress(shape)))


def _decode_texts(encoded: bytes) -> tuple[str, Iterator[tuple[str, int]]]:
    """Return the page title and each block's text and length."""
    title, *blocks = (
        zlib.decompress(encoded, RAW_DEFLATE_WBITS).decode().split(LINE_END)
    )
    return title, ((text, len(text)) for text in blocks)


def _decode_digests(encoded: bytes) -> tuple[str, Iterator[tuple[str, int]]]:
    """Return the page title and each block's digest (or title substring) and text length."""
    title_bytes, _, blocks = encoded.partition(LINE_END.encode())
    title = title_bytes.decode()

    def unpack_block(payload: bytes, length: int) -> tuple[str, int]:
        if length > 0:
            return LINE_END + payload.hex(), length
        offset = int.from_bytes(payload)
        return title[offset : offset - length], -length

    return title, (
        unpack_block(*block)
        for block in struct.iter_unpack(BLOCK_STRUCT_FORMAT, blocks)
    )


def _iter_path_hashes(shape: tuple, above: int) -> Iterator[int]:
    yield (path_hash := hash_label_path(above, shape[0]))
    for child in shape[1]:
        yield from _iter_path_hashes(child, path_hash)


def _hash(text: str, size: int) -> bytes:
    return blake2b(text.encode(errors="surrogatepass"), digest_size=size).digest()
