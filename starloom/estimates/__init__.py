"""Approximate queries using small, mergeable sketches, where exact results would shuffle every key."""
