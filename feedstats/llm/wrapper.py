"""Wrapper induction: infer the template shared by a few pages from one host and extract each page's content.

Each page's tree is aligned with an incrementally built template using simple tree matching (Yang, 1991), and
unmatched nodes are added to it. Template nodes whose text repeats across pages are constant; the others are variable
slots. A page's article is the region whose slots have the most varying text.

Unclosed tags can cause arbitrarily deep nesting, so all traversals are iterative rather than recursive.
"""

from bisect import bisect_left
from collections import Counter
from collections.abc import Generator, Iterator, Sequence
from dataclasses import dataclass, field
from functools import cached_property
from math import inf

from feedstats.llm.outline import LAYOUT_TAGS, Block, Page

# Tags, roles and class name tokens that indicate boilerplate. Variation alone is not enough: comments and teasers
# vary as much as articles do, and a host with a single page offers nothing to compare against.
_BOILERPLATE_NAMES = frozenset(
    "ad ads advert advertisement alert aside banner breadcrumb breadcrumbs comment comments complementary consent "
    "contentinfo cookie cookies dialog footer form header hidden masthead menu modal nav navbar navigation newsletter "
    "notice pagination popup promo related replies reply share sharing sidebar social sponsor sponsored subscribe "
    "widget".split()
)
_ARTICLE_TAGS = ("article", "main")
_TABLE_TAGS = ("table", "tbody", "td", "tfoot", "thead", "tr")
_HEADINGS = frozenset({"h1", "h2", "h3", "h4", "h5", "h6"})
# Minimum sample size. With fewer pages, similarities and differences may be due to chance.
_MIN_EVIDENCE = 6

_Match = tuple[float, tuple | None]


class _SubtreeProperty(cached_property):
    """A cached property that depends on the same property of the node's children and is computed bottom-up."""

    def __get__(self, node, owner=None):
        if node is None:
            return self
        pending = [node]
        for current in pending:
            pending += [
                child for child in current.children if self.attrname not in vars(child)
            ]
        for current in reversed(pending):
            vars(current)[self.attrname] = self.func(current)
        return vars(node)[self.attrname]


@dataclass(eq=False)
class _TemplateNode:
    """A node in the inferred template.

    ``texts`` maps each (text, non-link character count) pair to the number of pages that have it at this node.
    ``places`` maps each label to the indices of the children with that label.
    """

    label: tuple[str, str]
    children: list["_TemplateNode"] = field(default_factory=list)
    places: dict[tuple[str, str], list[int]] = field(default_factory=dict)
    texts: Counter[tuple[str, int]] = field(default_factory=Counter)
    pages: int = 0

    @cached_property
    def is_constant(self) -> bool:
        """Whether most of this node's text repeats across pages. This also covers a few rotating notices."""
        repeated_chars = sum(
            len(text) * count for (text, _), count in self.texts.items() if count > 1
        )
        return repeated_chars > sum(
            len(text) for (text, _), count in self.texts.items() if count == 1
        )

    @cached_property
    def variation(self) -> float:
        """Average non-link characters per page at this node, with repeated text down-weighted by its frequency."""
        return sum(
            plain_chars / count for (_, plain_chars), count in self.texts.items()
        ) / max(self.pages, 1)

    def always_has(self, block: Block) -> bool:
        """Return whether nearly all pages have this block in an otherwise variable slot, e.g. a call to action."""
        return not self.is_constant and self.texts[block[1:]] >= max(
            0.9 * self.pages, _MIN_EVIDENCE
        )


@dataclass(eq=False)
class _PageNode:
    """An element, or a group of merged siblings. ``blocks`` holds its own text blocks, keyed by page position.

    ``ceiling`` is an upper bound on its match score against any template node.
    """

    label: tuple[str, str]
    children: list["_PageNode"] = field(default_factory=list)
    blocks: dict[int, Block] = field(default_factory=dict)
    slot: _TemplateNode | None = None
    ceiling: float = 0.0

    @property
    def tag(self) -> str:
        return self.label[0]

    @_SubtreeProperty
    def plain_chars(self) -> int:
        return sum(block.plain_chars for block in self.blocks.values()) + sum(
            c.plain_chars for c in self.children
        )

    @property
    def own_variation(self) -> float:
        return self.slot.variation if self.blocks else 0.0

    @_SubtreeProperty
    def variation(self) -> float:
        return self.own_variation + sum(child.variation for child in self.children)

    @_SubtreeProperty
    def heaviest(self) -> "_PageNode":
        """The node in this subtree with the highest ``own_variation``."""
        return max(
            [self, *(child.heaviest for child in self.children)],
            key=lambda node: node.own_variation,
        )

    @cached_property
    def extent(self) -> range:
        """The range of page positions spanned by this node's own blocks."""
        return range(min(self.blocks, default=0), max(self.blocks, default=-1) + 1)

    @property
    def is_headline(self) -> bool:
        return self.tag == "h1" and not self.slot.is_constant

    @_SubtreeProperty
    def has_proven_headline(self) -> bool:
        is_confirmed = self.is_headline and self.slot.pages >= _MIN_EVIDENCE
        return is_confirmed or any(child.has_proven_headline for child in self.children)

    @_SubtreeProperty
    def has_headline(self) -> bool:
        return self.is_headline or any(child.has_headline for child in self.children)

    @_SubtreeProperty
    def tags(self) -> set[str]:
        return {self.tag}.union(*(child.tags for child in self.children))

    @_SubtreeProperty
    def article_weight(self) -> tuple[float, int]:
        """The maximum variation and maximum non-link character count among this subtree's article and main tags."""
        if self.tag in _ARTICLE_TAGS:
            return self.variation, self.plain_chars
        variations, char_counts = zip(
            (0.0, 0), *(child.article_weight for child in self.children)
        )
        return max(variations), max(char_counts)

    @_SubtreeProperty
    def link_excess(self) -> int:
        """Positive if this subtree's link density exceeds 75%."""
        own_excess = sum(
            len(block.text) - 4 * block.plain_chars for block in self.blocks.values()
        )
        return own_excess + sum(child.link_excess for child in self.children)

    @_SubtreeProperty
    def first_place(self) -> float:
        return min([inf, *self.blocks, *(child.first_place for child in self.children)])

    def walk(self) -> Iterator["_PageNode"]:
        """Traverse this subtree in preorder. A node's children may be replaced while it is being visited."""
        stack = [self]
        while stack:
            node = stack.pop()
            yield node
            stack += reversed(node.children)


def extract_articles(pages: Sequence[Page]) -> list[str]:
    """Extract the main text of each page, one block per line. The pages must be distinct."""
    trees = [_build_page_tree(page) for page in pages]
    template = _TemplateNode(("body", ""))
    seen_texts = set()
    for page, tree in zip(pages, trees):
        for node in reversed(list(tree.walk())):
            has_seen_text = any(
                block.text in seen_texts for block in node.blocks.values()
            )
            node.ceiling = (
                sum(child.ceiling for child in node.children) + 1 + has_seen_text / 2
            )
        stack = [(tree, template, _match_trees(tree, template)[1])]
        while stack:
            stack += _align_to_template(*stack.pop())
        seen_texts.update(block.text for block in page.blocks)
    return [_extract_article_text(tree) for tree in trees]


def _build_page_tree(page: Page) -> _PageNode:
    nodes = [_PageNode((element.tag, element.names)) for element in page.elements]
    for node, element in zip(nodes[1:], page.elements[1:]):
        nodes[element.parent].children.append(node)
    for position, block in enumerate(page.blocks):
        nodes[block.element].blocks[position] = block
    for node in nodes[0].walk():
        _merge_repeated_children(node)
    return nodes[0]


def _merge_repeated_children(node: _PageNode) -> None:
    """Merge sibling paragraphs, list items or rows, so that pages align regardless of how many each has."""
    merged: dict[object, _PageNode] = {}
    for child in node.children:
        is_mergeable = child.tag == "tr" or child.tag not in LAYOUT_TAGS
        first = merged.setdefault(child.label if is_mergeable else child, child)
        if first is not child:
            first.children += child.children
            first.blocks |= child.blocks
    node.children = list(merged.values())


def _match_trees(node: _PageNode, slot: _TemplateNode) -> _Match:
    """Run simple tree matching: maximize the pairs of same-label nodes while preserving parents and sibling order.

    Returns the score and the matched children as a linked list of (child, slot index, child's alignment, next).
    Each pair scores 1, plus 0.5 if the slot has seen the same text before, which disambiguates similar siblings.
    """
    stack = [_match_children(node, slot)]
    result = None
    while stack:
        try:
            stack.append(_match_children(*stack[-1].send(result)))
            result = None
        except StopIteration as stop:
            stack.pop()
            result = stop.value
    return result


def _match_children(
    node: _PageNode, slot: _TemplateNode
) -> Generator[tuple[_PageNode, _TemplateNode], _Match, _Match]:
    """Match one tree level, yielding each (child, slot) subproblem and receiving its result through ``send``.

    A child is only compared with slots that have the same label, and only if it could improve on the best score.
    """
    scores = [0.0] * (len(slot.children) + 1)
    alignments = [None] * (len(slot.children) + 1)
    for child in node.children:
        if child.label not in slot.places:
            continue
        prev_scores = scores[:]
        prev_alignments = alignments[:]
        for slot_index in slot.places[child.label]:
            if prev_scores[slot_index] + child.ceiling > scores[slot_index + 1]:
                child_score, alignment = yield child, slot.children[slot_index]
                score = prev_scores[slot_index] + child_score
                start = slot_index + 1
                stop = bisect_left(scores, score, start)
                scores[start:stop] = [score] * (stop - start)
                alignments[start:stop] = [
                    (child, slot_index, alignment, prev_alignments[slot_index])
                ] * (stop - start)
    has_seen_text = any(block[1:] in slot.texts for block in node.blocks.values())
    return scores[-1] + 1 + has_seen_text / 2, alignments[-1]


def _align_to_template(
    node: _PageNode, slot: _TemplateNode, alignment: tuple | None
) -> list[tuple]:
    """Record the node's texts in its slot. Each unmatched child gets a new slot after its previous sibling's.

    Returns a (child, slot, alignment) tuple for each child, to be aligned next.
    """
    node.slot = slot
    slot.texts.update({block[1:] for block in node.blocks.values()})
    slot.pages += bool(node.blocks)
    matches = {}
    while alignment:
        child, slot_index, child_alignment, alignment = alignment
        matches[child] = (slot_index, child_alignment)
    pending, slots, next_index = [], [], 0
    for child in node.children:
        slot_index, child_alignment = matches.get(child, (None, None))
        if slot_index is None:
            slots.append(_TemplateNode(child.label))
        else:
            slots += slot.children[next_index : slot_index + 1]
            next_index = slot_index + 1
        pending.append((child, slots[-1], child_alignment))
    if len(matches) < len(node.children):
        slot.children, slot.places = slots + slot.children[next_index:], {}
        for slot_index, child_slot in enumerate(slot.children):
            slot.places.setdefault(child_slot.label, []).append(slot_index)
    return pending


def _extract_article_text(root: _PageNode) -> str:
    page_chars = root.plain_chars
    stack = [(root, False)]
    while stack:
        node, in_article = stack.pop()
        _remove_boilerplate(node, page_chars, in_article)
        stack += [
            (child, in_article or child.tag in _ARTICLE_TAGS) for child in node.children
        ]

    region, headline = root, []
    while region.tag != "article" and (main_child := _find_main_content_child(region)):
        preceding = [
            node
            for child in region.children[: region.children.index(main_child)]
            for node in child.walk()
        ]
        headline = [node for node in preceding if node.is_headline][-1:] or headline
        region = main_child

    blocks = [
        *(item for node in headline for item in node.blocks.items()),
        *_content(region, region.heaviest),
    ]
    return "\n".join(block.text for _, block in sorted(blocks))


def _remove_boilerplate(node: _PageNode, page_chars: int, in_article: bool) -> None:
    """Remove children marked as boilerplate unless they contain the article. Keep headings from article headers."""
    retained = []
    for child in node.children:
        markers = _BOILERPLATE_NAMES.intersection([child.tag, *child.label[1].split()])
        if markers == {"header"} and in_article and child.tag not in _ARTICLE_TAGS:
            retained += [
                subnode
                for subnode in child.walk()
                if subnode.tag in _HEADINGS and not subnode.children
            ]
        elif not markers or _contains_article(child, page_chars):
            retained.append(child)
    node.children = retained


def _contains_article(node: _PageNode, page_chars: int) -> bool:
    """Return whether the subtree appears to contain the article.

    This requires a ``main`` element, or both ``h1`` and ``p`` elements. In the latter case, the headline must be
    known to vary across pages, or the subtree must hold most of the page's non-link text.
    """
    is_candidate = node.has_proven_headline or 2 * node.plain_chars > page_chars
    return "main" in node.tags or ({"h1", "p"} <= node.tags and is_candidate)


def _find_main_content_child(node: _PageNode) -> _PageNode | None:
    """Return the child container that holds the article, or ``None`` if no single child holds all of it.

    Prefers a child with substantial content that is tagged as an article or has a headline above its body text.
    Falls back to the child with most of the varying text, or with a slot that varies far more than any other.
    """
    candidates = [
        child
        for child in node.children
        if child.tag in LAYOUT_TAGS and child.children and child.variation
    ]
    if not candidates:
        return None

    def has_article(candidate: _PageNode) -> bool:
        variation, plain_chars = candidate.article_weight
        return 4 * variation > node.variation or 2 * plain_chars > node.plain_chars

    def has_headline_and_body(candidate: _PageNode) -> bool:
        is_substantial = (
            4 * candidate.heaviest.own_variation > node.heaviest.own_variation
        )
        return (
            is_substantial
            and not candidate.heaviest.is_headline
            and candidate.has_headline
        )

    preferred = list(filter(has_article, candidates)) or list(
        filter(has_headline_and_body, candidates)
    )
    best = max(
        preferred or candidates, key=lambda candidate: candidate.heaviest.own_variation
    )
    siblings = [
        child for child in node.children if child is not best and child.variation
    ]
    has_semantic_label = best.label[1] or best.tag in ("article", "section")
    if has_semantic_label and any(sibling.label == best.label for sibling in siblings):
        return None
    has_prose = any(
        sibling.tag == "p" and not sibling.slot.is_constant for sibling in siblings
    )
    is_dominant = all(
        best.heaviest.own_variation > 2 * sibling.heaviest.own_variation
        for sibling in siblings
    )
    return (
        best
        if preferred
        or (not has_prose and (is_dominant or 2 * best.variation > node.variation))
        else None
    )


def _content(region: _PageNode, body: _PageNode) -> Iterator[tuple[int, Block]]:
    """Yield (position, block) for the region's content, skipping link-heavy containers and comment threads.

    ``body`` is the node with the highest variation. Headings, lists and tables within its text are kept even if they
    repeat on other pages, since all of the text repeats when the pages are duplicates of a few articles.
    """
    stack = [(region, True)]
    while stack:
        node, in_prose = stack.pop()
        is_container = node.tag in LAYOUT_TAGS or node.tag in ("body", "ol", "ul")
        contains_body = node.heaviest is body and body.variation
        if (
            is_container
            and not contains_body
            and (node.link_excess > 0 or _is_comment_thread(node, body))
        ):
            continue
        is_content_slot = (
            node is body
            or not node.slot.is_constant
            or (node.tag == "h1" and len(node.slot.texts) > 1)
        )
        for position, block in node.blocks.items():
            is_article_text = (
                body.slot.is_constant
                or position in body.extent
                or node.slot.texts[block[1:]] == 1
            )
            if (
                is_content_slot or (in_prose and is_article_text)
            ) and not node.slot.always_has(block):
                yield position, block
        for child in node.children:
            is_prose = child.tag in _TABLE_TAGS or (
                child.tag not in LAYOUT_TAGS and not child.label[1]
            )
            stack.append((child, child.heaviest is body or (in_prose and is_prose)))


def _is_comment_thread(container: _PageNode, body: _PageNode) -> bool:
    """Return whether the container follows the body and, on any page, has repeated children such as user comments."""
    label_counts = Counter(
        slot.label
        for slot in container.slot.children
        if slot.label[0] in ("article", "div")
    )
    return (
        max(label_counts.values(), default=0) > 1
        and container.first_place >= body.extent.stop
    )
