"""Features for the block classifier: word counts and link densities of a block and its context.

A page's *content root* (``scope`` in feature names) is the container most likely to hold its
article, based on the headline and the amount of non-link text. A block's *branch* is the top-level
subtree of the content root that contains it. No feature acts as a hard rule, and class names and
ids are not used to find the content root.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from typing import NamedTuple

from reelcart.llm.html_blocks import Block, Container

# HTML tags and ARIA roles that are defined as separate from the main content.
_BOILERPLATE_TAGS_AND_ROLES = frozenset(
    "aside complementary contentinfo dialog footer menu nav navigation".split()
)
# Keywords in a class or id that often, but not always, indicate boilerplate.
_BOILERPLATE_WORDS = frozenset(
    """ad ads advert advertisement banner breadcrumb byline comment comments consent cookie footer
    menu modal nav newsletter popup promo related replies reply share sidebar social sponsored
    subscribe widget""".split()
)
_WORD_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
# A headline is assigned to the nearest enclosing container whose word count is at least this
# fraction of the largest container's.
_HEADED_SHARE = 1 / 3
# A container with more than this fraction of the content root's words is treated as a wrapper.
_WRAPPER_SHARE = 0.98


class BlockFeatures(NamedTuple):
    """A block's feature vector. Missing neighbours count as 0; shares are of non-link words.

    A ``loose`` block has no element of its own, and a ``verbatim`` block is code or a quotation.
    ``depth`` is the container depth below the content root, and ``headline_depth`` the depth below
    a nested container with a headline. ``container_share`` and ``parent_share`` are relative to the
    content root's largest container. ``apart_share`` is the fraction of the content root inside an
    enclosing boilerplate element or form, and ``named_share`` the fraction inside an enclosing
    container with a boilerplate class or id. Features that do not apply are -1.
    """

    words: int
    link_density: float
    previous_words: int
    previous_link_density: float
    next_words: int
    next_link_density: float
    heading: int
    loose: bool
    verbatim: bool
    depth: int
    container_share: float
    container_heading: int
    container_blocks: int
    parent_share: float
    headline_depth: int
    branch_link_density: float
    branch_share: float
    branch_blocks: int
    branch_heading: int
    in_section_or_cell: bool
    apart_share: float
    named_share: float
    scope_is_page: bool


@dataclass(slots=True)
class _ContainerStats:
    """Aggregates over a container's own blocks and over its whole subtree."""

    own_words: float = 0
    heading: int = 0
    words: float = 0
    blocks: int = 0
    link_densities: float = 0


class _ContainerContext(NamedTuple):
    depth: int = -1
    branch: int = 0
    apart_share: float = -1
    named_share: float = -1
    headline_depth: int = -1


def block_features(
    blocks: Sequence[Block], containers: Sequence[Container]
) -> Iterator[BlockFeatures]:
    """Yield the features of each block of a page."""
    all_stats = _compute_container_stats(blocks, containers)
    root_idx = _find_content_root(containers, all_stats)
    contexts = _compute_container_contexts(containers, all_stats, root_idx)
    content_stats = (
        s
        for s, context in zip(all_stats, contexts)
        if context.depth >= 0 > context.apart_share
    )
    max_own_words = max(1, *(stats.own_words for stats in content_stats))
    scope_is_page = containers[root_idx].tag != "article" and all_stats[
        root_idx
    ].blocks == len(blocks)
    metrics = [(0, 0), *((block.words, block.link_density) for block in blocks), (0, 0)]
    for block, prev_metrics, own_metrics, next_metrics in zip(
        blocks, metrics, metrics[1:], metrics[2:]
    ):
        stats, context = all_stats[block.container], contexts[block.container]
        branch_stats = all_stats[context.branch]
        yield BlockFeatures(
            *own_metrics,
            *prev_metrics,
            *next_metrics,
            heading=block.heading,
            loose=block.tag == containers[block.container].tag != "td",
            verbatim=block.tag in ("blockquote", "pre"),
            depth=context.depth,
            container_share=min(stats.own_words / max_own_words, 1),
            container_heading=stats.heading,
            container_blocks=stats.blocks,
            parent_share=min(
                all_stats[containers[block.container].parent].own_words / max_own_words,
                1,
            ),
            headline_depth=context.headline_depth,
            branch_link_density=branch_stats.link_densities / branch_stats.blocks,
            branch_share=branch_stats.words / max(all_stats[root_idx].words, 1),
            branch_blocks=branch_stats.blocks,
            branch_heading=branch_stats.heading,
            in_section_or_cell=containers[block.container].tag in ("section", "td"),
            apart_share=context.apart_share,
            named_share=context.named_share,
            scope_is_page=scope_is_page,
        )


def _compute_container_stats(
    blocks: Sequence[Block], containers: Sequence[Container]
) -> list[_ContainerStats]:
    all_stats = [_ContainerStats() for _ in containers]
    for block in blocks:
        stats = all_stats[block.container]
        stats.blocks += 1
        stats.link_densities += block.link_density
        if block.heading:
            stats.heading = min(stats.heading or block.heading, block.heading)
        else:
            stats.words = stats.own_words = stats.words + block.words * (
                1 - block.link_density
            )
    for container, stats in zip(containers[:0:-1], all_stats[:0:-1]):
        parent_stats = all_stats[container.parent]
        parent_stats.words += stats.words
        parent_stats.blocks += stats.blocks
        if stats.heading and not stats.words:
            parent_stats.heading = min(
                parent_stats.heading or stats.heading, stats.heading
            )
        parent_stats.link_densities += stats.link_densities
    return all_stats


def _find_content_root(
    containers: Sequence[Container], all_stats: Sequence[_ContainerStats]
) -> int:
    """Return the index of the content root.

    Prefer an ``article`` with a headline, then an ``article`` or a container with a headline, then
    ``main``, then the whole page.
    """
    min_words = _HEADED_SHARE * max(stats.own_words for stats in all_stats)
    # For each container outside boilerplate elements: its nearest enclosing article, and the
    # container that a headline inside it would be assigned to.
    ancestors = {0: (0, 0)}
    candidates = [(0, 0)]
    for idx, ((parent_idx, tag, role, _), stats) in enumerate(
        zip(containers, all_stats)
    ):
        if (
            parent_idx not in ancestors
            or not stats.blocks
            or not _BOILERPLATE_TAGS_AND_ROLES.isdisjoint((tag, role))
        ):
            continue
        article_idx, headline_owner_idx = ancestors[parent_idx]
        if tag == "article" and stats.link_densities < stats.blocks:
            article_idx = idx
            candidates.append((2, idx))
        if stats.words >= min_words and tag != "header":
            headline_owner_idx = idx
        ancestors[idx] = article_idx, headline_owner_idx
        if stats.heading == 1:
            is_whole_page = all_stats[headline_owner_idx].blocks == all_stats[0].blocks
            candidates.append(
                (3, article_idx)
                if article_idx
                else (0 if is_whole_page else 2, headline_owner_idx)
            )
        if "main" in (tag, role) or stats.blocks == all_stats[0].blocks:
            candidates.append((int("main" in (tag, role)), idx))
    return max(
        candidates,
        key=lambda candidate: (
            candidate[0],
            all_stats[candidate[1]].words,
            candidate[1],
        ),
    )[1]


def _compute_container_contexts(
    containers: Sequence[Container], all_stats: Sequence[_ContainerStats], root_idx: int
) -> list[_ContainerContext]:
    contexts = [_ContainerContext()] * len(containers)
    contexts[root_idx] = _ContainerContext(0, root_idx)
    for idx in range(root_idx + 1, len(containers)):
        parent_idx, tag, role, class_and_id = containers[idx]
        if (parent_context := contexts[parent_idx]).depth < 0:
            continue
        word_share = all_stats[idx].words / max(all_stats[root_idx].words, 1)
        if word_share > _WRAPPER_SHARE and not parent_context.depth:
            contexts[idx] = _ContainerContext(0, idx)
            continue
        is_boilerplate_element = (
            tag == "form" or not _BOILERPLATE_TAGS_AND_ROLES.isdisjoint((tag, role))
        )
        has_boilerplate_name = not _BOILERPLATE_WORDS.isdisjoint(
            map(str.lower, _WORD_PATTERN.findall(class_and_id))
        )
        is_under_headline = parent_context.headline_depth >= 0
        contexts[idx] = _ContainerContext(
            parent_context.depth + 1,
            parent_context.branch if parent_context.depth else idx,
            word_share if is_boilerplate_element else parent_context.apart_share,
            word_share if has_boilerplate_name else parent_context.named_share,
            (
                0
                if all_stats[idx].heading == 1
                else parent_context.headline_depth + is_under_headline
            ),
        )
    return contexts
