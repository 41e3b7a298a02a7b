"""In-memory reference implementations of the Merkle manifest and the prefix trie."""

import hashlib
from collections import defaultdict

FIELDS = ["doc_id", "source", "lang", "n_chars", "text"]


def sha256_hex(text):
    return hashlib.sha256(text.encode()).hexdigest()


def nulls_first(values):
    return [(value is not None, value) for value in values]


def hash_leaf(row):
    return sha256_hex(
        "".join(
            "-" if value is None else f"{len(str(value).encode())}:{value}"
            for value in row
        )
    )


def tree(nodes, fanout):
    """Return the Merkle root and each node's inclusion proof, as (left, right) sibling hashes per level."""
    proofs, leaves_per_node = [[] for _ in nodes], 1
    while len(nodes) > 1:
        groups = [
            nodes[start : start + fanout] for start in range(0, len(nodes), fanout)
        ]
        for leaf_idx, proof in enumerate(proofs):
            group_idx, pos = divmod(leaf_idx // leaves_per_node, fanout)
            proof.append(
                (
                    "".join(groups[group_idx][:pos]),
                    "".join(groups[group_idx][pos + 1 :]),
                )
            )
        nodes, leaves_per_node = [
            sha256_hex("".join(group)) for group in groups
        ], leaves_per_node * fanout
    return nodes[0], proofs


def compute_merkle_audit(rows, tamper_fn=lambda row: row, fanout=16):
    """Return (doc_id, leaf, subroot, root, proof digest, recomputed root, whether the roots match) for each row."""
    by_source = defaultdict(list)
    for row in sorted(
        rows, key=lambda row: nulls_first([row[1], row[0], hash_leaf(row)])
    ):
        by_source[row[1]].append(row)
    subtrees = [
        tree([hash_leaf(row) for row in group], fanout) for group in by_source.values()
    ]
    root, subroot_proofs = tree([subroot for subroot, _ in subtrees], fanout)
    results = []
    for group, (subroot, leaf_proofs), subroot_proof in zip(
        by_source.values(), subtrees, subroot_proofs
    ):
        for row, leaf_proof in zip(group, leaf_proofs):
            node = hash_leaf(tamper_fn(row))
            for left, right in leaf_proof + subroot_proof:
                node = sha256_hex(left + node + right)
            proof_digest = sha256_hex(
                "".join(left + right for left, right in leaf_proof + subroot_proof)
            )
            results.append(
                (
                    row[0],
                    hash_leaf(row),
                    subroot,
                    root,
                    proof_digest,
                    node,
                    node == root,
                )
            )
    return sorted(results, key=nulls_first)


def group_conversations(rows):
    conversations = defaultdict(list)
    normalized = [
        (conv_id, turn, role or "", text or "")
        for conv_id, turn, role, text in rows
        if conv_id is not None
    ]
    for conv_id, _, role, text in sorted(normalized, key=nulls_first):
        conversations[conv_id].append((role, text))
    return dict(conversations)


def build_trie_nodes(conversations):
    """Return one tuple per trie node.

    The fields are conv_id, depth, parent_conv_id, n_convs, n_children, n_leaves, saved_tokens and a digest of the IDs
    of the conversations that end at the node.
    """
    ids_by_prefix = defaultdict(list)
    child_counts = defaultdict(int)
    for conv_id, turns in sorted(conversations.items()):
        for depth in range(len(turns) + 1):
            ids_by_prefix[tuple(turns[:depth])].append(conv_id)
    for prefix in ids_by_prefix:
        child_counts[prefix[:-1]] += bool(prefix)
    leaf_counts = defaultdict(int)
    saved_tokens = defaultdict(int)
    for prefix, ids in ids_by_prefix.items():
        for depth in range(len(prefix) + 1):
            leaf_counts[prefix[:depth]] += not child_counts[prefix]
            saved_tokens[prefix[:depth]] += (
                (len(ids) - 1) * len(prefix[-1][1]) if prefix else 0
            )
    nodes = []
    for prefix, ids in ids_by_prefix.items():
        terminal_digest = sha256_hex(
            ",".join(
                str(conv_id)
                for conv_id in ids
                if len(conversations[conv_id]) == len(prefix)
            )
        )
        parent_id = ids_by_prefix[prefix[:-1]][0] if prefix else None
        nodes.append(
            (
                ids[0],
                len(prefix),
                parent_id,
                len(ids),
                child_counts[prefix],
                leaf_counts[prefix],
                saved_tokens[prefix],
                terminal_digest,
            )
        )
    return sorted(nodes, key=nulls_first)
