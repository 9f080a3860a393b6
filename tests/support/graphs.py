"""Reference implementations of graph metrics, computed directly from their definitions."""

from __future__ import annotations

from collections import Counter, defaultdict


class ReferenceGraph:
    def __init__(self, pairs):
        self.weights = Counter((src, dst) for src, dst in pairs if src and dst)
        self.nodes = sorted({node for edge in self.weights for node in edge})
        self.targets = defaultdict(set)
        self.sources = defaultdict(set)
        for src, dst in self.weights:
            self.targets[src].add(dst)
            self.sources[dst].add(src)
        self.neighbours = {
            n: (self.targets[n] | self.sources[n]) - {n} for n in self.nodes
        }

    def origin(self):
        return min(self.nodes, key=lambda node: (-len(self.sources[node]), node))

    def rank_history(self, iterations=20, weighted=False):
        edge_weights = self.weights if weighted else dict.fromkeys(self.weights, 1)
        out_weights = {
            src: sum(edge_weights[src, dst] for dst in self.targets[src])
            for src in self.nodes
        }
        history = [{node: 1.0 for node in self.nodes if self.targets[node]}]
        for _ in range(iterations):
            contributions = Counter()
            for src, dst in edge_weights:
                if src in history[-1]:
                    contributions[dst] += (
                        history[-1][src] * edge_weights[src, dst] / out_weights[src]
                    )
            history.append(
                {node: 0.15 + 0.85 * value for node, value in contributions.items()}
            )
        return history

    def _received(self, scores, node):
        return sum(scores[src] / len(self.targets[src]) for src in self.sources[node])

    def _stuck(self, scores):
        return sum(scores[node] for node in self.nodes if not self.targets[node])

    def converged_ranks(self):
        ranks = dict.fromkeys(self.nodes, 1.0)
        for _ in range(120):
            dangling_share = self._stuck(ranks) / len(self.nodes)
            ranks = {
                n: 0.15 + 0.85 * (self._received(ranks, n) + dangling_share)
                for n in self.nodes
            }
        return ranks

    def personalized_scores(self, origin):
        scores = {node: float(node == origin) for node in self.nodes}
        for _ in range(20):
            restart_mass = 0.15 + 0.85 * self._stuck(scores)
            scores = {node: 0.85 * self._received(scores, node) for node in self.nodes}
            scores[origin] += restart_mass
        return {node: score for node, score in scores.items() if score > 0}

    def hubs_and_authorities(self):
        def propagate_scores(scores, adjacency):
            sums = {
                node: sum(scores[neighbour] for neighbour in adjacency[node])
                for node in self.nodes
            }
            max_sum = max(sums.values())
            return {node: value / max_sum for node, value in sums.items()}

        hubs = dict.fromkeys(self.nodes, 1.0)
        for _ in range(20):
            authorities = propagate_scores(hubs, self.sources)
            hubs = propagate_scores(authorities, self.targets)
        return [(node, hubs[node], authorities[node]) for node in self.nodes]

    @staticmethod
    def distances(start, adjacency):
        distance_by_node, frontier, distance = {start: 0}, {start}, 0
        while frontier:
            distance += 1
            frontier = (
                set()
                .union(*(adjacency[node] for node in frontier))
                .difference(distance_by_node)
            )
            distance_by_node.update(dict.fromkeys(frontier, distance))
        return distance_by_node

    def hops(self, origin):
        hops = self.distances(origin, self.targets)

        def get_predecessor(node):
            predecessors = [
                src
                for src in self.sources[node]
                if hops.get(src) == hops.get(node, 0) - 1
            ]
            return min(predecessors, default=None)

        return [(node, hops.get(node), get_predecessor(node)) for node in self.nodes]

    def reach(self, hops=3):
        reachable = {node: 1 << position for position, node in enumerate(self.nodes)}
        for _ in range(hops):
            previous = dict(reachable)
            for src, dst in self.weights:
                reachable[src] |= previous[dst]
        return {node: bitset.bit_count() for node, bitset in reachable.items()}

    def _classes(self, get_members):
        rows = {}
        for node in self.nodes:
            if node not in rows:
                members = get_members(node)
                rows.update(
                    {member: (member, node, len(members)) for member in members}
                )
        return list(rows.values())

    def groups(self):
        return self._classes(lambda node: self.distances(node, self.neighbours))

    def strong_components(self):
        def find_strong_component(node):
            if not (self.targets[node] and self.sources[node]):
                return {node}
            return self.distances(node, self.targets).keys() & self.distances(
                node, self.sources
            )

        return self._classes(find_strong_component)

    def triangles(self):
        for node, neighbours in self.neighbours.items():
            count = (
                sum(
                    len(neighbours & self.neighbours[neighbour])
                    for neighbour in neighbours
                )
                // 2
            )
            max_triangles = len(neighbours) * (len(neighbours) - 1) / 2
            yield node, len(neighbours), count, (
                count / max_triangles if max_triangles else 0.0
            )

    def core_numbers(self):
        cores, remaining, k = {}, set(self.nodes), 0
        while remaining:
            low_degree_nodes = {
                node
                for node in remaining
                if len(self.neighbours[node] & remaining) <= k
            }
            cores.update(dict.fromkeys(low_degree_nodes, k))
            remaining -= low_degree_nodes
            k += not low_degree_nodes
        return cores

    def betweenness(self):
        totals = dict.fromkeys(self.nodes, 0.0)
        for source in self.nodes:
            distance = self.distances(source, self.neighbours)
            predecessors = {
                n: [m for m in self.neighbours[n] if distance[m] < d]
                for n, d in distance.items()
            }
            path_counts, dependency = {}, Counter()
            for node in distance:
                path_counts[node] = (
                    sum(path_counts[pred] for pred in predecessors[node]) or 1
                )
            for node in reversed(distance):
                for pred in predecessors[node]:
                    dependency[pred] += (
                        path_counts[pred] / path_counts[node] * (1 + dependency[node])
                    )
                totals[node] += dependency[node] if node != source else 0
        ordered_pairs = max((len(self.nodes) - 1) * (len(self.nodes) - 2), 1)
        return {node: total / ordered_pairs for node, total in totals.items()}

    def modularity(self, community):
        total_degree = sum(map(len, self.neighbours.values()))
        internal_degree, volume = 0, Counter()
        for node, neighbours in self.neighbours.items():
            internal_degree += sum(
                community[neighbour] == community[node] for neighbour in neighbours
            )
            volume[community[node]] += len(neighbours)
        return internal_degree / total_degree - sum(
            (value / total_degree) ** 2 for value in volume.values()
        )


def compute_earliest_arrivals(edges, since):
    """Return each node's earliest arrival from the node with the highest in-degree.

    Edges are ``(msg_id, sent_at, src, dst)`` tuples and are replayed in timestamp order.
    """
    graph = ReferenceGraph(edge[2:] for edge in edges)
    arrivals = {graph.origin(): (since, None, None)}
    for sent_at, msg_id, src, dst in sorted(
        (t, n, src, dst) for n, t, src, dst in edges if t
    ):
        if src in arrivals and sent_at > arrivals[src][0]:
            arrivals.setdefault(dst, (sent_at, msg_id, src))
    return [(node, *arrivals.get(node, (None, None, None))) for node in graph.nodes]
