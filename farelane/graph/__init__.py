"""Graph algorithms implemented with joins and aggregations, applied to zones and resent trips.

Nodes and edges stay on the executors. Iterations checkpoint their state to shared storage, which truncates
lineage and survives executor loss. The algorithms run until convergence, with no iteration limit.
"""
