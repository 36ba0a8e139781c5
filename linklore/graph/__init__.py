"""Iterative analyses of the link graph.

Each iteration is checkpointed to shared scratch space, so losing an executor only reruns one iteration.
"""
