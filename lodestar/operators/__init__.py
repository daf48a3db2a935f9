"""DataFrame operators: baskets, mining, rules, graphs, joins, quantiles and splits."""
