SELECT topic, "partition", "offset", channel FROM regs_all
