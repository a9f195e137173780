SELECT ['其他', '服饰鞋包', '家装家饰', '家电', '美妆', '母婴', '3C数码', '运动户外', '食品'][parent_code + 1] AS category_name,
       count(*) AS buy_cnt
FROM {{buys_with_parent}}
GROUP BY 1
