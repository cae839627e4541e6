rank() OVER (PARTITION BY id ORDER BY
    list_transform(list_filter(limits, lambda b: b.op = 'around' AND b.attr = <argument>),
                   lambda b: [abs(amounts[b.attr] - b.lo), amounts[b.attr]])) = 1
