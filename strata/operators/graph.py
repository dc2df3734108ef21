"""Property graphs as two DataFrames, queried and mutated with joins.

``vertices(id bigint, labels array<string>, props map<string,string>)`` and
``edges(id bigint, src bigint, dst bigint, type string, props map<string,string>)``.
Every pattern has a fixed length, so a match is one edge join and one
vertex join per hop; filters on labels and properties are applied to the
vertex sets before they are joined, so selective hops shrink the join early.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strata.operators.ordering import assign_ids


@dataclass
class Graph:
    vertices: DataFrame
    edges: DataFrame


@dataclass
class Node:
    """A pattern node: optional label and property equalities."""
    label: str | None = None
    props: dict[str, str] = field(default_factory=dict)


@dataclass
class Hop:
    """A pattern edge from variable ``src`` to variable ``dst`` with an edge type."""
    src: str
    type: str
    dst: str
    name: str


def node_filter(label: str | None = None, props: dict[str, str] | None = None,
                labels_col: str = "labels", props_col: str = "props") -> Column:
    cond = F.lit(True)
    if label is not None:
        cond = cond & F.array_contains(F.col(labels_col), label)
    for k, v in (props or {}).items():
        cond = cond & (F.col(props_col).getItem(k) == F.lit(v))
    return cond


def nodes(g: Graph, label: str | None = None, props: dict[str, str] | None = None) -> DataFrame:
    return g.vertices.where(node_filter(label, props))


def label_counts(g: Graph) -> DataFrame:
    """Vertices per label set (labels sorted, so order inside a set does not matter), highest first."""
    return (g.vertices.groupBy(F.array_sort("labels").alias("label_set")).agg(F.count(F.lit(1)).alias("nodes"))
            .orderBy(F.desc("nodes"), F.asc("label_set")))


def edge_type_counts(edges: DataFrame) -> DataFrame:
    return edges.groupBy("type").agg(F.count(F.lit(1)).alias("edges")).orderBy(F.desc("edges"), F.asc("type"))


def match(g: Graph, pattern_nodes: dict[str, Node], hops: list[Hop], where: Column | None = None,
          distinct_edges: bool = True) -> DataFrame:
    """All bindings of a conjunctive pattern.

    Output columns per node variable ``v``: ``v_id``, ``v_labels``, ``v_props``;
    per hop: ``<name>_id``. Edges bound in one pattern are distinct from each
    other, as in a graph query language's MATCH.
    """
    def vset(var: str) -> DataFrame:
        n = pattern_nodes.get(var, Node())
        return nodes(g, n.label, n.props).select(F.col("id").alias(f"{var}_id"), F.col("labels").alias(f"{var}_labels"),
                                                 F.col("props").alias(f"{var}_props"))

    bound: set[str] = set()
    out = None
    for hop in hops:
        e = g.edges.where(F.col("type") == hop.type).select(
            F.col("id").alias(f"{hop.name}_id"), F.col("src").alias(f"_{hop.name}_src"),
            F.col("dst").alias(f"_{hop.name}_dst"))
        if out is None:
            out = e
        else:
            keys = []
            if hop.src in bound:
                keys.append(F.col(f"{hop.src}_id") == F.col(f"_{hop.name}_src"))
            if hop.dst in bound:
                keys.append(F.col(f"{hop.dst}_id") == F.col(f"_{hop.name}_dst"))
            cond = keys[0]
            for k in keys[1:]:
                cond = cond & k
            out = out.join(e, cond, "inner")
        for var, end in ((hop.src, "src"), (hop.dst, "dst")):
            if var not in bound:
                out = out.join(vset(var), F.col(f"_{hop.name}_{end}") == F.col(f"{var}_id"), "inner")
                bound.add(var)
        out = out.drop(f"_{hop.name}_src", f"_{hop.name}_dst")
    for var in pattern_nodes:
        if var not in bound:
            raise ValueError(f"pattern node {var} is not on any hop")
    if distinct_edges:
        names = [h.name for h in hops]
        for i in range(len(names)):
            for j in range(i + 1, len(names)):
                if hops[i].type == hops[j].type:
                    out = out.where(F.col(f"{names[i]}_id") != F.col(f"{names[j]}_id"))
    return out.where(where) if where is not None else out


def neighbour_counts(g: Graph, src_label: str | None, edge_type: str, dst: Node | None = None) -> DataFrame:
    """Per source vertex (of the label), the number of edges of the type to matching targets (0 included)."""
    e = g.edges.where(F.col("type") == edge_type)
    if dst is not None:
        e = e.join(nodes(g, dst.label, dst.props).select(F.col("id").alias("dst")), "dst", "left_semi")
    counts = e.groupBy(F.col("src").alias("id")).agg(F.count(F.lit(1)).alias("edges"))
    return (nodes(g, src_label).select("id").join(counts, "id", "left")
            .withColumn("edges", F.coalesce("edges", F.lit(0)).cast("long")))


def lacking_neighbours(g: Graph, label: str, edge_type: str, names: list[str], mode: str = "not_all",
                       name_prop: str = "name") -> DataFrame:
    """Vertices of ``label`` lacking neighbours named in ``names``.

    ``mode='not_all'``: missing at least one of the names (not all present);
    ``mode='none'``: having none of them.
    """
    base = nodes(g, label).select("id", "props")
    hits = None
    for i, nm in enumerate(names):
        c = neighbour_counts(g, label, edge_type, Node(props={name_prop: nm})).select(
            "id", (F.col("edges") > 0).alias(f"_has{i}"))
        hits = c if hits is None else hits.join(c, "id")
    flags = [F.col(f"_has{i}") for i in range(len(names))]
    if mode == "none":
        keep = ~F.greatest(*flags) if len(flags) > 1 else ~flags[0]
    else:
        keep = ~F.least(*flags) if len(flags) > 1 else ~flags[0]
    return base.join(hits, "id").where(keep).drop(*[f"_has{i}" for i in range(len(names))])


def list_edges(g: Graph, src_ids: DataFrame | None = None, edge_type: str | None = None,
               last: int | None = None) -> DataFrame:
    """Edges of some sources (and type), or the ``last`` edges by highest id."""
    e = g.edges
    if edge_type is not None:
        e = e.where(F.col("type") == edge_type)
    if src_ids is not None:
        e = e.join(src_ids.select(F.col("id").alias("src")), "src", "left_semi").select(*g.edges.columns)
    if last is not None:
        e = e.orderBy(F.desc("id")).limit(last)
    return e


def next_id(df: DataFrame) -> int:
    """One above the largest id in use (a scalar aggregate)."""
    top = df.agg(F.max("id")).first()[0]
    return (top or 0) + 1


def add_nodes(g: Graph, new: list[tuple[list[str], dict[str, str]]]) -> tuple[Graph, DataFrame]:
    """Create labelled vertices with fresh ids; nothing is de-duplicated."""
    spark = g.vertices.sparkSession
    start = next_id(g.vertices)
    rows = [(start + i, labels, props) for i, (labels, props) in enumerate(new)]
    created = spark.createDataFrame(rows, "id bigint, labels array<string>, props map<string,string>")
    return Graph(g.vertices.unionByName(created), g.edges), created


def endpoint_pairs(left: DataFrame, right: DataFrame, salt_buckets: int = 64) -> DataFrame:
    """Every (src, dst) pair of two matched vertex sets (ids in column ``id``).

    The pattern asks for every pair, so the result is as large as the product
    of the two sides. The left side is spread over salt buckets, the right side
    is repeated once in each, and they join on the bucket, so the product is
    split across tasks.
    """
    lhs = left.select(F.col("id").alias("src"), F.pmod(F.xxhash64("id"), F.lit(salt_buckets)).alias("_b"))
    rhs = right.select(F.col("id").alias("dst"), F.explode(F.sequence(F.lit(0), F.lit(salt_buckets - 1))).alias("_b"))
    return lhs.join(rhs, "_b").drop("_b")


def add_edges(g: Graph, specs: list[tuple[Node, str, Node]]) -> tuple[Graph, DataFrame]:
    """For each (source pattern, type, target pattern) create an edge per pair of matches; no match, no edge."""
    created = None
    for src, etype, dst in specs:
        pairs = endpoint_pairs(nodes(g, src.label, src.props), nodes(g, dst.label, dst.props))
        part = pairs.withColumn("type", F.lit(etype))
        created = part if created is None else created.unionByName(part)
    numbered = assign_ids(created, ["type", "src", "dst"], start=next_id(g.edges), name="id")
    new_edges = numbered.select("id", "src", "dst", "type", F.create_map().cast("map<string,string>").alias("props"))
    return Graph(g.vertices, g.edges.unionByName(new_edges)), new_edges


def set_node_properties(g: Graph, cond: Column, props: dict[str, str]) -> Graph:
    """Overwrite or add properties on matching vertices; other properties are kept."""
    new = F.create_map(*[x for k, v in props.items() for x in (F.lit(k), F.lit(v))])
    kept = F.map_filter("props", lambda k, v: ~k.isin(list(props)))
    return Graph(g.vertices.withColumn("props", F.when(cond, F.map_concat(kept, new)).otherwise(F.col("props"))),
                 g.edges)


def add_label(g: Graph, cond: Column, label: str) -> Graph:
    """Add a label once (adding it again changes nothing)."""
    return Graph(g.vertices.withColumn("labels", F.when(cond, F.array_union("labels", F.array(F.lit(label))))
                                       .otherwise(F.col("labels"))), g.edges)


def merge_edges(g: Graph, src: Node, etype: str, dst: Node, on_match: dict[str, str]) -> Graph:
    """For every (src, dst) pair: set ``on_match`` properties on existing edges of the type, else create a bare edge."""
    pairs = endpoint_pairs(nodes(g, src.label, src.props), nodes(g, dst.label, dst.props))
    existing = g.edges.where(F.col("type") == etype).join(pairs, ["src", "dst"], "left_semi").select("id")
    new_props = F.map_concat(F.map_filter("props", lambda k, v: ~k.isin(list(on_match))),
                             F.create_map(*[x for k, v in on_match.items() for x in (F.lit(k), F.lit(v))]))
    marked = g.edges.join(existing.withColumn("_hit", F.lit(True)), "id", "left")
    updated = marked.withColumn("props", F.when(F.col("_hit"), new_props).otherwise(F.col("props"))).drop("_hit")
    missing = pairs.join(g.edges.where(F.col("type") == etype).select("src", "dst"), ["src", "dst"], "left_anti")
    created = assign_ids(missing.withColumn("type", F.lit(etype)), ["src", "dst"], start=next_id(g.edges), name="id")
    created = created.select("id", "src", "dst", "type", F.create_map().cast("map<string,string>").alias("props"))
    return Graph(g.vertices, updated.select(*g.edges.columns).unionByName(created))


def retype_edges(g: Graph, old: str, new: str, src: Node | None = None, dst: Node | None = None) -> Graph:
    """Ensure one ``new`` edge per distinct (src, dst) joined by an ``old`` edge, then delete these ``old`` edges.

    Parallel edges collapse into one and their properties are lost; an
    existing ``new`` edge between the pair is reused. Edges whose ends don't fit ``src`` and ``dst`` stay.
    """
    olds = g.edges.where(F.col("type") == old)
    if src is not None:
        olds = olds.join(nodes(g, src.label, src.props).select(F.col("id").alias("src")), "src", "left_semi")
    if dst is not None:
        olds = olds.join(nodes(g, dst.label, dst.props).select(F.col("id").alias("dst")), "dst", "left_semi")
    pairs = olds.select("src", "dst").distinct()
    missing = pairs.join(g.edges.where(F.col("type") == new).select("src", "dst"), ["src", "dst"], "left_anti")
    created = assign_ids(missing.withColumn("type", F.lit(new)), ["src", "dst"], start=next_id(g.edges), name="id")
    created = created.select("id", "src", "dst", "type", F.create_map().cast("map<string,string>").alias("props"))
    kept = g.edges.join(olds.select("id"), "id", "left_anti") if src or dst else g.edges.where(F.col("type") != old)
    return Graph(g.vertices, kept.select(*g.edges.columns).unionByName(created))


def delete_edges(g: Graph, edge_ids: DataFrame) -> tuple[Graph, DataFrame]:
    """Delete the listed edges (column ``id``); vertices stay."""
    doomed = edge_ids.select("id").distinct()
    return Graph(g.vertices, g.edges.join(doomed, "id", "left_anti").select(*g.edges.columns)), doomed


def detach_delete(g: Graph, vertex_ids: DataFrame) -> Graph:
    """Delete vertices and every edge touching them, so no edge dangles."""
    doomed = vertex_ids.select("id").distinct()
    edges = (g.edges.join(doomed.select(F.col("id").alias("src")), "src", "left_anti")
             .join(doomed.select(F.col("id").alias("dst")), "dst", "left_anti")).select(*g.edges.columns)
    return Graph(g.vertices.join(doomed, "id", "left_anti").select(*g.vertices.columns), edges)


def check_graph_unique(df: DataFrame, prop: str, name: str) -> DataFrame:
    """Values of a property held by more than one vertex or edge; missing values are exempt."""
    value = F.col("props").getItem(prop)
    return (df.where(value.isNotNull()).groupBy(value.alias("value")).agg(F.count(F.lit(1)).alias("holders"))
            .where(F.col("holders") > 1).select(F.lit(name).alias("check"), "value", "holders"))
