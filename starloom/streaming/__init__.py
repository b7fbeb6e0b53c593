"""Tables maintained incrementally with Structured Streaming.

Late rows must never be dropped, so watermarks cannot be used to evict operator state. The stored
tables serve as the state instead: each micro-batch is compared against them and committed together
with its batch ID, which makes replays idempotent. Tables are sorted by their lookup key, and each
micro-batch writes only the rows it changes.
"""
