"""Batch plans: the order pipeline over a topic dump, loads and history jobs."""
