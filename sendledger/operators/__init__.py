"""DataFrame transformations. Most are lazy; some materialize an intermediate result that they read twice.

The data can be heavily skewed on any code, order, campaign or send, so all operators follow three rules:

* Pre-aggregate rows before shuffling wherever the result allows it.
* Use window functions only on partitions whose size is bounded by the date range. Otherwise use
  ``joins.add_group_aggregates`` or ``ordering.partitioned_prefix_scan``.
* Structure joins so that adaptive query execution can split skewed keys, and let Spark choose what
  to broadcast based on size.
"""
