"""DataFrame transformations.

Operators do not write tables. Most are lazy, but those that reuse an intermediate result
materialize it eagerly in the shared checkpoint directory.
"""
