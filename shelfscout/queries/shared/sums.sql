count(*) OVER peers AS known_r, count(l) OVER peers AS known_l, count(s) OVER peers AS known_s,
sum(r) OVER peers AS sum_r, sum(n) OVER peers AS sum_n, sum(l) OVER peers AS sum_l, sum(s) OVER peers AS sum_s
