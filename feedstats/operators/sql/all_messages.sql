{{deliveries}},
{{messages}}
